"""Quality classifier, source divergence and token alignment against brute force and held-out rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from servicebay.llm import byte_bpe, quality_classifier, source_divergence, token_alignment

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ------------------------------------------------------------------ quality classifier


def test_quality_is_told_on_held_out_texts(spark):
    # Made-up prose; the bad half is deliberately corrupted for the test.
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "ul", "ka", "wi", "ber"], 3))
    bad = [lambda w: w + "###", lambda w: w + " | ", lambda w: f"{w} {w} {w}"]
    rows = []
    for i in range(900):
        words = [word() for _ in range(int(rng.integers(5, 60)))]
        rows.append((i, " ".join(map(bad[i % 3], words) if i % 2 else words), i % 2 == 0))
    rows += [(1000, None, None), (1001, "", None), (1002, " \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    labels = docs.select("doc_id", F.col("good").cast("int").alias("quality"))
    weights = quality_classifier.learn_quality(docs, labels.filter("doc_id % 3 > 0"), "quality")
    found = docs.select("doc_id", "good", quality_classifier.quality_score(docs, weights).alias("score")).collect()
    held_out = [(r["score"] >= 0.5) == r["good"] for r in found if r["good"] is not None and r["doc_id"] % 3 == 0]
    assert np.mean(held_out) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if r["good"] is None}) == 1
    none = quality_classifier.learn_quality(docs, labels.limit(0), "quality")
    assert {r[0] for r in docs.select(quality_classifier.quality_score(docs, none)).collect()} == {0.5}


def test_learner_follows_the_regularised_leader():
    learner = quality_classifier.Learner()
    leader, squares, constant, constant_squares = 0.0, 0.0, 0.0, 0.0
    pull, shrink = quality_classifier.LAMBDA_1, quality_classifier.LAMBDA_2
    rate = lambda n: (quality_classifier.BETA + n**0.5) / quality_classifier.ALPHA
    for label in (1, 1, 0, 1):
        w = 0.0 if abs(leader) <= pull else -(leader - np.sign(leader) * pull) / (rate(squares) + shrink)
        c = -constant / rate(constant_squares)
        slope = 1 / (1 + np.exp(-(0.5 * w + c))) - label
        leader += 0.5 * slope - (rate(squares + (0.5 * slope) ** 2) - rate(squares)) * w
        squares += (0.5 * slope) ** 2
        constant += slope - (rate(constant_squares + slope**2) - rate(constant_squares)) * c
        constant_squares += slope**2
        learner.update(np.array([7]), np.array([0.5]), label)
    expected = [-(leader - np.sign(leader) * pull) / (rate(squares) + shrink), -constant / rate(constant_squares)]
    assert learner.weights(np.array([7, quality_classifier.BUCKETS])) == pytest.approx(expected)


# ------------------------------------------------------------------ source divergence


def _divergence_by_hand(rows: list[tuple], least: int, top: int) -> set:
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for lang, own in documents.items():
        kept = [t for t, n in own.items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def chances(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        p, q = {s: chances(c) for s, c in groups.items()}, chances(sum(groups.values(), Counter()))
        for source in groups:
            pairs = [(-sum(abs(p[source][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != source]
            terms = [(q[t] - p[source][t], t.encode()) for t in kept if groups[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


@pytest.mark.parametrize(("least", "cells"), [(3, 1 << 15), (2, 20)])
def test_source_divergence(documents, odd_documents, monkeypatch, least, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
    found = source_divergence.source_divergence(documents, least_documents=least, top_terms=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _divergence_by_hand(odd_documents, least, 7)


def test_long_shared_beginnings_are_told_apart(spark):
    # Made-up terms that differ only after many bytes, and one that is the beginning of others.
    stem = "schifffahrt" * 6
    rows = [(i, " ".join([stem, stem + "en"][: 1 + i % 2] + ["é" * 40 + "ab"[i % 2]]), "de", "xy"[i % 2]) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = source_divergence.source_divergence(docs, least_documents=4)
    assert {tuple(r) for r in found.collect()} == _divergence_by_hand(rows, 4, 50)


def test_terms_that_are_names_of_languages(spark):
    rows = [(i, ["de de en", "en", "de"][i % 3], ["de", "en"][i % 2], "ab"[i % 4 < 2]) for i in range(40)] + [(99, "en", "de", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for least in (12, 13, 14):
        found = source_divergence.source_divergence(docs, least_documents=least)
        assert {tuple(r) for r in found.collect()} == _divergence_by_hand(rows, least, 50)


# ------------------------------------------------------------------ token alignment


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), file.read()


def _align_by_hand(a: list[tuple], b: list[tuple]) -> tuple[list, list]:
    """Links and written groups of two lists of (id, begin, end)."""
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    common = sorted({e for *_, e in a} & {e for *_, e in b})
    inside = lambda tokens, s, e: ",".join(str(i) for i, t, f in tokens if s <= t and f <= e)
    return links, [f"{inside(a, s, e)}|{inside(b, s, e)}" for s, e in zip([0, *common], common)]


def test_token_alignment(spark, documents, odd_documents, vocabularies):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    # Odd spellings, made up for the test; the first cannot be told from a space by the piece model.
    odd = ["▁ x", " ", "a ", "\n b  \n\n  c ", "<|endoftext|> <s> <0x41>", "\x1c z \x1c", "ﬁ  é", " \xa0 y", "日本語 テキスト"]
    rows = [(r[0], r[1]) for r in odd_documents if len(r[1] or "") < 2_000] + [(1000 + i, t) for i, t in enumerate(odd)]
    spelled, lengths = byte_bpe._encoding(vocabularies[0], byte_bpe.SPLIT_PATTERN), {}

    def spans(sizes: list[tuple]) -> list[tuple]:
        ends = np.cumsum([n for _, n in sizes]).tolist()
        return [(i, e - n, e) for (i, n), e in zip(sizes, ends)]

    def size(piece: int) -> int:
        return lengths.setdefault(piece, 1 if second.is_byte(piece) else len(second.id_to_piece(piece).replace("▁", " ").encode()))

    aligned, documents_with = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        links, groups = ([], []) if "▁" in (text or "") else _align_by_hand(
            spans([(i, len(spelled.decode_single_token_bytes(i))) for i in a]), spans([(i, size(i)) for i in b])
        )
        aligned.append((doc_id, len(a) if groups else 0, len(b) if groups else 0, groups, links))
        documents_with.update(set(links))
    best = defaultdict(int)
    for (a, _), n in documents_with.items():
        best[a] = max(best[a], n)
    expected = Counter(
        (i, a, b, len(g), len(k), sum(documents_with[x] == best[x[0]] for x in k), sum(documents_with[x] for x in k),
         sha256(";".join(g).encode()).hexdigest() if g else "")
        for i, a, b, g, k in aligned
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = token_alignment.alignment_figures(docs, *vocabularies)
    assert Counter(tuple(r) for r in found.collect()) == expected
    written = docs.select("doc_id", token_alignment.written_groups(*vocabularies, "text").alias("groups"))
    assert Counter(tuple(r) for r in written.collect()) == Counter((i, ";".join(g)) for i, _, _, g, _ in aligned)


def test_galloping_search_finds_every_place():
    rng = np.random.default_rng(9)
    for size, more in ((0, 5), (1, 1), (300, 300), (40, 5_000)):
        one, other = (np.append(np.sort(rng.choice(9_999, n, replace=False)), 10_000)[-max(n, 1) :] for n in (size, more))
        places, back = token_alignment.match_ends(one, other)
        assert (places == np.searchsorted(other, one)).all() and (back == np.searchsorted(one, other)).all()


# ------------------------------------------------------------------ empty tables


def test_empty_tables_give_empty_results(no_documents, vocabularies):
    labels = no_documents.select("doc_id", F.lit(1).alias("quality"))
    weights = quality_classifier.learn_quality(no_documents, labels, "quality")
    assert no_documents.select(quality_classifier.quality_score(no_documents, weights)).count() == 0
    assert source_divergence.source_divergence(no_documents).count() == 0
    assert token_alignment.alignment_figures(no_documents, *vocabularies).count() == 0
