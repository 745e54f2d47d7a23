"""Small made-up documents that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, text_key string"


def _prose(rng: random.Random, words: int) -> str:
    syllables = ["ta", "ri", "mo", "shen", "ul", "ber", "é", "ñor", "ka", "wi"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents() -> list[tuple]:
    """Prose with copies, near copies, shared passages, ties, nulls, odd characters and repeated rows.

    The column ``text_key`` has a name that operators could want for themselves.
    """
    rng = random.Random(7)
    texts = [_prose(rng, rng.randint(1, 120)) for _ in range(60)]
    passage = _prose(rng, 30)
    texts += [f"{_prose(rng, 20)}\n{passage}\n{_prose(rng, 15)}" for _ in range(12)]
    texts += [texts[3]] * 5 + [texts[50]] * 2
    near = _prose(rng, 150)
    texts += [near, near.replace(" ", "  ", 1)]
    texts += [" ".join([*near.split()[:i], "edit", *near.split()[i + 1 :]]) for i in (10, 60, 149)]
    texts += [None, "", "   \n\t ", None, "a", "\x00\x01 zero \x00", "\x1c\x85\xa0 separators   x", "ABC'll 12,5 été"]
    texts += ["one two three four", "one two three four", "tick " * 400, "long " + "x" * 5000, _prose(rng, 3000)]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "b", None]), "own") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[3], "en", "a", None), (None, "no id", None, None, None)]


@pytest.fixture(scope="session")
def documents(spark, odd_documents):
    return spark.createDataFrame(odd_documents, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
