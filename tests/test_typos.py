"""Corrections of misspelt categories against a comparison of all values."""

from __future__ import annotations

import random
from collections import Counter
from functools import lru_cache

from servicebay.operators.typos import category_corrections, correct_categories, edit_distance, value_counts


def _distance(one: str, other: str) -> int:
    @lru_cache(None)
    def cost(i: int, j: int) -> int:
        if not i or not j:
            return i + j
        best = min(cost(i - 1, j) + 1, cost(i, j - 1) + 1, cost(i - 1, j - 1) + (one[i - 1] != other[j - 1]))
        if i > 1 and j > 1 and one[i - 1] == other[j - 2] and one[i - 2] == other[j - 1]:
            best = min(best, cost(i - 2, j - 2) + 1)
        return best

    return cost(len(one), len(other))


def _misspelt(rnd: random.Random, word: str) -> str:
    for _ in range(rnd.randint(0, 3)):
        i = rnd.randrange(len(word))
        word = rnd.choice([word[:i] + word[i + 1 :], word[:i] + "é" + word[i:], word[:i] + word[i : i + 2][::-1] + word[i + 2 :]]) or "x"
    return word


def test_edit_distance_matches_the_full_table():
    rnd = random.Random(1)
    for _ in range(3000):
        one = "".join(rnd.choices("abc", k=rnd.randint(0, 7)))
        other = _misspelt(rnd, one) if one and rnd.random() < 0.7 else "".join(rnd.choices("abc", k=rnd.randint(0, 7)))
        assert edit_distance(one, other) == min(_distance(one, other), 3)


def test_corrections_match_a_comparison_of_all_values(spark):
    # Made-up misspellings, deliberately corrupted for the test, of values with a common beginning.
    rnd = random.Random(6)
    stems = ["oil change", "general engine service", "general engine repair", "tyre", "x" * 300]
    lines = Counter()
    for _ in range(400):
        lines[_misspelt(rnd, rnd.choice(stems))] += rnd.choice([1, 2, 30])
    lines.update({s: 2000 for s in stems})
    lines["general engine servic"] += 150  # corrected itself, and frequent enough to correct others
    rows = [("a", v, n) for v, n in lines.items()]
    found = {r["value"]: (r["corrected"], r["lines"]) for r in category_corrections(spark.createDataFrame(rows, "column_name string, value string, lines long")).collect()}
    best = {}
    for v, n in lines.items():
        near = [(d, -m, w.encode(), w) for w, m in lines.items() if m >= 10 * n for d in [edit_distance(v, w)] if d <= 2 and len(v) >= 5 * d]
        if near:
            best[v] = min(near)[3]
    final = lambda v: final(best[v]) if v in best else v
    assert len(best) > 50
    assert found == {v: (final(v), lines[v]) for v in best}


def test_corrections_are_applied_by_column(spark):
    rows = [("oil change", "oil chnage", 1)] * 20 + [("oil chnage", "oil chnage", 2), (None, "other", 3)]
    visits = spark.createDataFrame(rows, "Service_Type string, Status string, n int")
    found = category_corrections(value_counts(visits, ["Service_Type", "Status"]))
    assert [tuple(r) for r in found.select("column_name", "value", "corrected", "lines").collect()] == [("Service_Type", "oil chnage", "oil change", 1)]
    corrected = Counter(tuple(r) for r in correct_categories(visits, found).select("Service_Type", "Status", "n").collect())
    assert corrected == Counter([("oil change", "oil chnage", 1)] * 20 + [("oil change", "oil chnage", 2), (None, "other", 3)])
