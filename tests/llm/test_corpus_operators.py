"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from servicebay.llm import (
    backoff_lm,
    byte_bpe,
    chat_format,
    exact_dedup,
    language_id,
    near_duplicates,
    quality_votes,
    repeated_passages,
    source_mix,
    token_store,
)
from servicebay.llm.components import connected_components
from servicebay.llm.texts import WORD

WORDS = re.compile(WORD)


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


# ------------------------------------------------------------------ exact duplicates


def test_digest_index_survives_growth_and_deletion():
    index = exact_dedup.DigestIndex(buckets=2)
    digests = [bytes([i % 256, i // 256] * 16) for i in range(3000)]
    for d in digests:
        index.insert(d)
    assert all(index.find(d) >= 0 for d in digests)
    for d in digests[::2]:
        index.delete(d)
    assert [index.find(d) >= 0 for d in digests] == [i % 2 == 1 for i in range(3000)]


def test_exact_duplicates(documents, odd_documents):
    groups = defaultdict(list)
    for row in odd_documents:
        groups[row[1] or ""].append(row[0])
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = Counter((r[0], keep[r[1] or ""], len(groups[r[1] or ""]), r[0] == keep[r[1] or ""]) for r in odd_documents)
    assert _rows(exact_dedup.mark_exact_duplicates(documents).drop("text_sha256")) == expected
    left = exact_dedup.drop_exact_duplicates(documents)
    assert left.columns == documents.columns
    assert Counter(r["text"] or "" for r in left.collect()) == Counter(dict.fromkeys(groups, 1))


# ------------------------------------------------------------------ near duplicates


def _groups(rows: list[tuple], links: dict) -> dict:
    """Smallest id that each id is connected with."""
    root = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a, others in links.items():
            low = min(root[b] for b in [a, *others])
            for b in [a, *others]:
                if root[b] != low:
                    root[b], changed = low, True
    return root


def test_near_duplicates(documents, odd_documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 300)  # so that groups span several tiles
    rows = [r for r in odd_documents if r[0] is not None]
    words = {r[0]: tuple(WORDS.findall(r[1] or "")) for r in rows}
    sets = {i: {w[k : k + 5] for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b) > 0
    links = {i: [j for j in sets if j != i and similar(sets[i], sets[j])] for i in sets}
    classes = _groups(rows, links)
    texts = {i: len({words[j] for j in links[i]} - {words[i]}) for i in sets}
    found = near_duplicates.near_duplicates(documents.filter("doc_id is not null"))
    assert _rows(found) == Counter((r[0], classes[r[0]], texts[r[0]]) for r in rows)
    left = near_duplicates.drop_near_duplicates(documents)
    assert {r["doc_id"] for r in left.collect()} - {None} == set(classes.values())


@pytest.mark.parametrize("texts", [[None], [None, "a b c d e f"], ["a b c d e f", None], ["a b", "", "a b c", " \n"]])
def test_texts_without_words_have_no_links(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert _rows(near_duplicates.near_duplicates(docs)) == Counter((i, i, 0) for i in range(len(texts)))


def test_prefix_is_shortened_for_recall():
    assert near_duplicates.prefix_length(0.95) > near_duplicates.prefix_length(0.8) > near_duplicates.prefix_length(0.5)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert _rows(found) == Counter([(i, 1) for i in range(1, 41)] + [(i, 100) for i in range(100, 130)])


# ------------------------------------------------------------------ repeated passages


def _remove_by_hand(rows: list[tuple]) -> Counter:
    first: dict[bytes, float] = {}
    order = lambda r: math.inf if r[0] is None else r[0]
    data = {id(r): (r[1] or "").encode() for r in rows}
    for r in rows:
        text = data[id(r)]
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(first.get(text[i : i + 50], math.inf), order(r))
    found = Counter()
    for r in rows:
        text, gone = data[id(r)], set()
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < order(r):
                gone.update(range(i, i + 50))
        spans = tuple((i, next(j for j in range(i, len(text) + 1) if j not in gone) - i) for i in sorted(gone) if i - 1 not in gone)
        found[r[0], len(text), spans, bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    return found


def test_repeated_passages(documents, odd_documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 9_000)  # several shards and buckets
    found = repeated_passages.remove_repeated_passages(documents).collect()
    got = Counter((r["doc_id"], r["n_bytes"], tuple((s[0], s[1]) for s in r["removed"]), bytes(r["kept"])) for r in found)
    assert got == _remove_by_hand(odd_documents)


def test_merged_transform_equals_one_transform():
    texts = [b"banana bandana", b"ananas", b"a banana", b"band"]
    whole, _ = repeated_passages.transform(texts)
    halves = [repeated_passages.transform(texts[:2])[0], repeated_passages.transform(texts[2:])[0]]
    side, _ = repeated_passages.merge(*halves)
    merged = np.empty(len(side), np.uint8)
    merged[~side], merged[side] = halves
    assert merged.tobytes() == whole.tobytes()


# ------------------------------------------------------------------ language model


def test_text_scores(documents, odd_documents, monkeypatch):
    monkeypatch.setattr(backoff_lm, "SHARD_TOKENS", 900)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [([*WORDS.findall((r[1] or "").translate(lower)), None], r[0] is not None and r[0] % 3 > 0, r[0]) for r in odd_documents]
    words = Counter(w for t, learn, _ in texts if learn for w in t)
    grams = Counter(tuple(t[i : i + n]) for t, learn, _ in texts if learn for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total, kinds = sum(words.values()), len(words)
    expected = []
    for tokens, learn, doc_id in texts:
        base = sum(math.log10((words[w] + 1) / (total + kinds + 1)) for w in tokens)
        score = 0.0
        for i, w in enumerate(tokens):
            chance = (words[w] or kinds) / (total + kinds)
            for state in (tuple(tokens[i - n : i]) for n in (1, 2) if n <= i):
                seen = grams[state]
                new = min(backoff_lm.NEW_WORDS * seen**backoff_lm.GROWTH, backoff_lm.MOST_NEW)
                chance = (grams[*state, w] + new * chance) / (seen + new) if seen else chance
            score += math.log10(chance)
        expected.append((-1 if doc_id is None else doc_id, learn, len(tokens), sum(words[w] > 0 for w in tokens), base, score))
    found = backoff_lm.score_texts(documents, F.col("doc_id") % 3 > 0)
    got = [(r[0] if r[0] is not None else -1, *r[1:6]) for r in found.collect()]
    assert np.allclose(np.array(sorted(got), float), np.array(sorted(expected), float))


def test_what_always_follows_becomes_near_certain(spark):
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("check the oil then check the brakes").alias("text"))
    row = backoff_lm.score_texts(docs, F.lit(True)).first()
    # Only the first word, two in eight, and twice the one after "check the", one in two, are open.
    assert row["score"] == pytest.approx(math.log10(2 / 8 / 2 / 2), abs=0.02)


# ------------------------------------------------------------------ language identification


def test_languages_are_told_apart(spark):
    # Made-up words of two kinds stand in for two languages.
    rng = np.random.default_rng(1)
    kinds = {"xx": ["kra", "tok", "vik", "zum"], "yy": ["ola", "eia", "ura", "iso"]}
    rows = [(i, " ".join("".join(rng.choice(kinds[k], 3)) for _ in range(8)), k) for i in range(60) for k in kinds]
    rows += [(900, None, "xx"), (901, "12 !?", "yy"), (902, "ola", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.filter("doc_id % 2 = 0"))
    found = docs.select("doc_id", "lang", language_id.predict_language(docs, model).alias("p")).select("doc_id", "lang", "p.*")
    got = [tuple(r) for r in found.toDF("doc_id", "lang", "predicted", "score").collect()]
    assert all(p == lang for i, lang, p, _ in got if i < 900)
    assert sorted((i, p) for i, _, p, _ in got if i >= 900) == [(900, "und"), (901, "und"), (902, "yy")]
    assert all(0 <= score <= 1 for *_, score in got)


def test_any_number_of_languages(spark):
    # Made-up languages, each with letters of its own.
    rows = [(f"l{i}", " ".join([chr(0x4E00 + 3 * i + k) * 2 for k in range(3)] * 4)) for i in range(300)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = docs.select("lang", language_id.predict_language(docs, language_id.learn_languages(docs)).alias("p"))
    assert all(r["p"]["lang"] == r["lang"] and 0.5 < r["p"]["score"] <= 1 for r in found.collect())


# ------------------------------------------------------------------ quality


def test_quality_signals_and_votes(documents, odd_documents, spark):
    signals = documents.select("doc_id", "text", quality_votes.quality_signals("text").alias("s"))
    for row in signals.collect():
        text = row["text"] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert tuple(row["s"])[:6] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)
        )
    noise = [(1000 + i, " ".join(f"{w}###" for w in r[1].split()[:40]), None, None, None) for i, r in enumerate(odd_documents[:20])]
    both = documents.unionByName(spark.createDataFrame(noise, documents.schema))
    kept = {r["doc_id"] for r in quality_votes.keep_good(both).collect()}
    good = {i for i, t, *_ in odd_documents[:60] if len(WORDS.findall(t)) >= 10}
    assert good <= kept and not kept & {r[0] for r in noise}


@pytest.mark.parametrize("kind", ["combining marks", "punctuation"])
def test_a_clean_third_that_one_rule_could_dislike_is_kept(spark, kind):
    # Made-up prose; the noise is deliberately corrupted for the test.
    rng = np.random.default_rng(11)
    latin, marked = ["ta", "ri", "mo", "ul", "ka"], ["कि", "नी", "मु", "लो", "रे"]

    def prose(own: str) -> str:
        words = ["".join(rng.choice(marked if own == "combining marks" else latin, 3)) for _ in range(60)]
        return (", " if own == "punctuation" else " ").join(words)

    rows = [(i, prose("plain")) for i in range(500)] + [(1000 + i, prose(kind)) for i in range(300)]
    rows += [(2000 + i, prose("plain").replace(" ", "### ")) for i in range(100)]
    kept = {r["doc_id"] for r in quality_votes.keep_good(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {i for i, _ in rows if i < 2000}


# ------------------------------------------------------------------ mixing


def test_mix_comes_near_its_targets(spark):
    sizes = np.random.default_rng(3).integers(1, 60, 4000)
    rows = [(i, "w " * int(n), ("a", "b", None, "hot")[min(i % 7, 3)]) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.mix_report(docs).collect()
    taken, targets, sources = Counter(), {}, Counter()
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
        sources[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sources.values()))
    for source, target in targets.items():
        assert target <= 2 * sources[source] + 1e-6 and abs(taken[source] - target) <= 60
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(source_mix.word_count("text"))).first()[0] == sum(taken.values())


# ------------------------------------------------------------------ tokens


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize(("chunk", "overlap"), [(65_536, 1_024), (300, 40)])
def test_byte_bpe_equals_the_library(documents, odd_documents, ranks, monkeypatch, chunk, overlap):
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARS", chunk)
    monkeypatch.setattr(byte_bpe, "OVERLAP_CHARS", overlap)
    encoded = byte_bpe.encode_documents(documents, ranks)
    assert encoded.columns == [*documents.columns, "token_ids"]
    library = byte_bpe._encoding(ranks, byte_bpe.SPLIT_PATTERN)
    rows = encoded.withColumn("bytes", byte_bpe.decode_ids(ranks, "token_ids")).collect()
    assert len(rows) == len(odd_documents)
    for row in rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]) == (row["text"] or "").encode()


def test_packed_ids_are_addressable():
    ids = np.random.default_rng(5).choice([3, 255, 256, 65_535, 65_536, 2**31 - 1], 3000).astype(np.uint32)
    levels, marks, counts = token_store.pack(ids)
    assert (token_store.unpack(levels, marks) == ids).all()
    assert [token_store.token_at(levels, marks, counts, i) for i in range(0, 3000, 7)] == ids[::7].tolist()


def test_words_that_differ_in_case_are_learned_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        encoder = token_store.WordEncoder(file.read())
    # Made-up spellings; the last text is not in Latin-1 and keeps its case until the tokenizer folds it.
    texts = ["Straße, STRAßE straße,\tÉté ÉTÉ", "the The THE the.", "", "ΣΑΣ İX The 漢字’S"]
    assert [i.tolist() for i in encoder.encode(texts)] == [
        encoder._tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]
    known = set(encoder._known)
    assert {"straße", "straße,", "été", "the", "the."} <= known
    assert not known & {"STRAßE", "Straße,", "ÉTÉ", "Été", "THE"}


def test_token_store(spark, documents, odd_documents, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        definition = file.read()
    path = str(tmp_path / "tokens")
    token_store.write_tokens(documents, path, definition, end_id=2)
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    stored = sorted((r["start"], r["doc_id"], r["token_ids"]) for r in token_store.read_documents(spark, path).collect())
    ids = [i for _, _, own in stored for i in own]
    assert [s for s, _, _ in stored] == np.cumsum([0, *[len(own) for _, _, own in stored]])[:-1].tolist()
    assert [d for _, d, _ in stored] == sorted((r[0] for r in odd_documents), key=lambda i: (i is not None, i))
    expected = Counter((r[0], *tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2) for r in odd_documents)
    assert Counter((d, *own) for _, d, own in stored) == expected
    places = spark.createDataFrame([(0,), (77,), (len(ids) - 1,), (len(ids),)], "place long")
    assert _rows(token_store.read_tokens(spark, path, places)) == Counter((p, ids[p]) for p in (0, 77, len(ids) - 1))


# ------------------------------------------------------------------ chat


def test_chat_round_trip(spark):
    # Made-up turns, some with the template's own marks in them.
    turns = [
        (1, 2, "assistant", "b<|im_end|>\n<|im_start|>user\nx"), (1, 1, "user", "\\<|im_sep|>\\"), (1, 3, "assistant", ""),
        (1, 4, "assistant", "<\\|"), (1, None, "sys\ntem<|", "first"), (2, 1, None, None), (2, 1, "user", "é<"), (2, 1, "user", "é<"),
    ]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = formatted.select(
        "conv_id", "formatted", chat_format.read_turns("formatted").alias("turns"), chat_format.learned_texts("formatted", "loss_spans").alias("learned")
    ).collect()
    got = {r["conv_id"]: r for r in rows}
    for conv in (1, 2):
        own = sorted(((t[1] is not None, t[1] or 0), t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        assert [tuple(t) for t in got[conv]["turns"]] == [(role, text) for _, role, text in own]
        assert got[conv]["learned"] == [text for _, role, text in own if role == "assistant"]
    assert got[1]["formatted"].count(chat_format.START) == 3  # three answers in a row share one header


# ------------------------------------------------------------------ empty tables


def test_empty_tables_give_empty_results(no_documents, ranks, tmp_path, spark):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb").read()
    token_store.write_tokens(no_documents, str(tmp_path / "none"), definition, end_id=2)
    model = language_id.learn_languages(no_documents)
    results = [
        exact_dedup.mark_exact_duplicates(no_documents),
        exact_dedup.drop_exact_duplicates(no_documents),
        near_duplicates.near_duplicates(no_documents),
        repeated_passages.remove_repeated_passages(no_documents),
        backoff_lm.score_texts(no_documents, F.lit(True)),
        no_documents.select(language_id.predict_language(no_documents, model)),
        quality_votes.keep_good(no_documents),
        source_mix.mix_report(no_documents),
        source_mix.mix_sources(no_documents),
        byte_bpe.encode_documents(no_documents, ranks),
        token_store.read_documents(spark, str(tmp_path / "none")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
