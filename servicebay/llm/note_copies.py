"""Notes that are copied from visit to visit, also with small changes: boilerplate rather than findings.

Notes with the same words (runs of letters, marks and digits, in lower case) are one text.  Two texts are near
copies when at least 0.7 of the three-word runs found in either are in both; the near-duplicate join finds
and verifies them.

How many visits have a text or a near copy of it is counted without listing pairs: the visits of a text's near
copies are added up where the pair is verified.  Only a visit with several notes could count twice.  Visits
with the same texts form one bundle.  Two near copies of one text always have a run in common, so the few
bundles in which two texts share a run are kept by name and counted once per text; all others just add up.

Defined cases: a missing note, or one without words, is left out; a note without a visit or a branch counts as
text but adds no visit or branch; repeated rows count once; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .near_duplicates import links_of, one_per_class, verify_candidates
from .texts import text_or_empty, words_of

RUN_WORDS = 3
SIMILARITY = 0.7
#: Share of the least similar near copies that are found; of closer ones it is more.
RECALL = 0.99


def note_words(text: str | Column) -> Column:
    """The words of a note in lower case, joined by single spaces."""
    return F.lower(F.array_join(F.regexp_extract_all(text_or_empty(text), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)), " "))


def _runs(words: str) -> Column:
    """Hashes of the different three-word runs; a shorter text is one run."""
    parts = words_of(words)
    starts = F.sequence(F.lit(1), F.greatest(F.size(parts) - (RUN_WORDS - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(parts, i, RUN_WORDS))))


def _add_visits(similarity: float):
    """Near copies of each text in a tile, their visits, and the bundles that they belong to."""

    def add_visits(tile: pa.Table) -> pa.Table:
        tile = one_per_class(tile)
        visits = tile.column("alone").to_numpy()
        bundles = tile.column("bundles").to_pylist()
        bundled = np.array([len(b) > 0 for b in bundles])
        copies, near_visits = np.zeros((2, len(tile)), np.int64)
        reached = [set() for _ in bundles]
        for row, linked in links_of(tile, similarity, RUN_WORDS):
            copies[row] += len(linked)
            copies[linked] += 1
            near_visits[row] += visits[linked].sum()
            near_visits[linked] += visits[row]
            reached[row].update(*(bundles[other] for other in linked[bundled[linked]]))
            if bundled[row]:
                for other in linked:
                    reached[other].update(bundles[row])
        found = pa.table(
            {
                "note": tile.column("note"),
                "copies": copies,
                "near_visits": near_visits,
                "bundles": pa.array([list(r) for r in reached], pa.list_(pa.int64())),
            }
        )
        return found.filter(pa.array(copies > 0))

    return add_visits


def _bundles(held: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visits of each ``note`` by bundle, and the bundles in which two texts share a run."""
    pairs = held.filter("visit is not null").select("note", "visit").distinct()
    visits = pairs.groupBy("visit").agg(
        F.count("*").alias("notes"), F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("note")), F.sum(F.col("note") % 1_000_003)).alias("bundle")
    )
    sizes = materialize(pairs.join(visits, "visit").groupBy("note", "bundle", "notes").agg(F.count("*").alias("visits")))
    runs = sizes.filter("notes > 1").join(texts, "note").select("bundle", F.explode(_runs("words")).alias("run"))
    similar = runs.groupBy("bundle", "run").count().filter("count > 1").select("bundle").distinct()
    return sizes, materialize(similar)


def copied_notes(
    notes: DataFrame, text_col: str = "Mechanic_Notes", visit_col: str = "Job_Card_No", branch_col: str = "workshop_code"
) -> DataFrame:
    """One row per text: ``words``, its ``visits`` and ``branches``, and its near copies.

    ``near_texts`` counts the other texts that are near copies, ``near_visits`` the visits with any of them or
    with the text itself.
    """
    held = materialize(
        notes.select(note_words(text_col).alias("words"), F.col(visit_col).alias("visit"), F.col(branch_col).alias("branch"))
        .filter("words != ''")
        .withColumn("note", F.xxhash64("words"))
    )
    branches = held.select("note", "branch").distinct().groupBy("note").agg(F.count("branch").alias("branches"))
    texts = materialize(held.groupBy("note").agg(F.first("words").alias("words")).join(branches, "note"))
    sizes, similar = _bundles(held, texts)
    by_name = sizes.join(similar.withColumn("named", F.lit(True)), "bundle", "left").withColumn("named", F.coalesce("named", F.lit(False)))
    own = by_name.groupBy("note").agg(
        F.sum("visits").alias("visits"),
        F.sum(F.when(~F.col("named"), F.col("visits")).otherwise(0)).alias("alone"),
        F.collect_list(F.when(F.col("named"), F.col("bundle"))).alias("bundles"),
    )
    counted = materialize(
        texts.join(own, "note", "left")
        .na.fill(0, ["visits", "alone"])
        .withColumn("bundles", F.coalesce("bundles", F.array().cast("array<long>")))
    )
    rows = counted.select(F.col("note").alias("id"), F.col("words").alias("text"), "note", "alone", "bundles")
    schema = "note long, copies long, near_visits long, bundles array<long>"
    found = verify_candidates(rows, _add_visits(SIMILARITY), schema, SIMILARITY, recall=RECALL, shingle_words=RUN_WORDS)[2]

    near = found.groupBy("note").agg(F.sum("copies").alias("near_texts"), F.sum("near_visits").alias("others"))
    reached = counted.select("note", "bundles").unionByName(found.select("note", "bundles"))
    bundle_visits = sizes.join(similar, "bundle", "left_semi").groupBy("bundle").agg(F.first("visits").alias("bundled"))
    by_bundle = (
        reached.select("note", F.explode("bundles").alias("bundle"))
        .distinct()
        .join(bundle_visits, "bundle")
        .groupBy("note")
        .agg(F.sum("bundled").alias("bundled"))
    )
    return (
        counted.join(near, "note", "left")
        .join(by_bundle, "note", "left")
        .na.fill(0, ["near_texts", "others", "bundled"])
        .select("words", "visits", "branches", "near_texts", (F.col("alone") + F.col("others") + F.col("bundled")).alias("near_visits"))
    )
