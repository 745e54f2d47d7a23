"""Copied notes against a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from servicebay.llm import near_duplicates, note_copies

SCHEMA = "Job_Card_No string, workshop_code string, Mechanic_Notes string, words string"


def _words(text: str | None) -> str:
    kept = [c if unicodedata.category(c)[0] in "LMN" else " " for c in text or ""]
    return " ".join("".join(kept).lower().split())


def _all_pairs(rows: list[tuple]) -> Counter:
    visits, branches = defaultdict(set), defaultdict(set)
    for visit, branch, text, _ in rows:
        if words := _words(text):
            visits[words] |= {visit} - {None}
            branches[words] |= {branch} - {None}
    runs = {}
    for words in visits:
        parts = words.split()
        runs[words] = {tuple(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))}
    found = Counter()
    for words, own in runs.items():
        near = [w for w, r in runs.items() if w != words and 10 * len(own & r) >= 7 * len(own | r)]
        reached = visits[words].union(*(visits[w] for w in near))
        found[words, len(visits[words]), len(branches[words]), len(near), len(reached)] += 1
    return found


@pytest.fixture(scope="module")
def notes() -> list[tuple]:
    """Notes made up for this test: boilerplate with small changes, several notes on a visit, odd rows."""
    rng = random.Random(3)
    parts = ["belt", "hose", "filter", "worn", "re-torqued", "café", "pump", "left", "checked", "mount", "5", "Ölfilter"]
    templates = [rng.choices(parts, k=k) for k in (2, 3, 4, 12, 25, 40, 40)]
    rows = []
    for i in range(400):
        words = list(rng.choice(templates))
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = rng.choice(parts)
        text = rng.choice([" ", "  ", ", ", "\n"]).join(words)
        rows.append((f"V{rng.randrange(150)}", rng.choice("ABC"), rng.choice([str.upper, str.lower, str])(text), "own"))
    odd = [None, "", " - ", "ok", "OK!", "ok ok ok ok", "ok ok ok", "hose " * 3000, "été २"]
    return rows + [("V1", "A", text, None) for text in odd] + [(None, None, "ok", None), (None, "B", "nobody", None)] + rows[:9]


@pytest.mark.parametrize("tile", [200, 1_000_000])
def test_copied_notes(spark, notes, tile, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)  # groups in several tiles, and in one
    found = note_copies.copied_notes(spark.createDataFrame(notes, SCHEMA).repartition(3))
    assert Counter(tuple(r) for r in found.collect()) == _all_pairs(notes)


def test_no_notes(spark):
    assert note_copies.copied_notes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_short_notes_fill_a_tile_with_their_prefixes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 1000)
    columns = ["id class", "id first_id", "3L shingles", "array_repeat(id, 24) prefixes", "id div 2 root"]
    tiles = near_duplicates._tiles(spark.range(400).selectExpr(*columns)).groupBy("packed", "area", "block").count().collect()
    assert sum(t["count"] for t in tiles) == 400
    assert max(t["count"] for t in tiles) * (3 + 24) <= 1000
