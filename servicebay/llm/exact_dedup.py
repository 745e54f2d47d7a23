"""Exact duplicates, found by an index of the digests that are live.

Every text is named by its SHA-256.  A cuckoo filter says quickly which digests may already be
live; a hit counts only after the full digest stored in that slot's entry has been compared.
Of equal texts the row with the largest id stays, so a newer copy deletes the entry of the older
one and inserts its own.  When an insertion finds no free slot the filter doubles and is filled
again from the stored digests.

The index runs twice: over each partition as it is read, which leaves one entry per text and
partition however many copies there are, and again over the entries dealt by digest.  A text that
a third of all rows share therefore reaches its second index as one entry per partition.

Defined cases: a null text counts as empty; a null id is smaller than every other id and stays
only when no row of its text has an id; rows that repeat both id and text share one verdict in
:func:`mark_exact_duplicates`, and :func:`drop_exact_duplicates` keeps one of them; an empty table
gives an empty result; other columns are ignored or passed through.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .texts import text_or_empty, unused_name

_NO_ID = -(2**63)
_ENTRY = "digest binary, keep_id long, group_size long"


class DigestIndex:
    """Cuckoo filter over stored digests; supports look-up, insertion and deletion.

    Each bucket has four slots.  A slot holds 16 bits of a digest and the number of the entry
    whose full digest confirms a hit.
    """

    SLOTS = 4
    MAX_MOVES = 200

    def __init__(self, buckets: int = 256):
        self.digests: list[bytes | None] = []
        self._free: list[int] = []
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self._prints = array("H", bytes(2 * self.SLOTS * buckets))
        self._entries = array("q", bytes(8 * self.SLOTS * buckets))

    def _place(self, digest: bytes) -> tuple[int, int]:
        """Fingerprint (never 0, which marks a free slot) and first bucket."""
        return int.from_bytes(digest[:2], "little") or 1, int.from_bytes(digest[2:8], "little") % self.buckets

    def _other(self, bucket: int, fingerprint: int) -> int:
        """The second bucket of a fingerprint; its own inverse, as the bucket count is a power of two."""
        return bucket ^ (fingerprint * 0x5BD1E995 % self.buckets)

    def _slot(self, digest: bytes) -> int:
        fingerprint, first = self._place(digest)
        for bucket in (first, self._other(first, fingerprint)):
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self._prints[slot] == fingerprint and self.digests[self._entries[slot]] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> int:
        """Entry number of a live digest, or -1."""
        slot = self._slot(digest)
        return -1 if slot < 0 else self._entries[slot]

    def insert(self, digest: bytes) -> int:
        """Adds a digest that is not live and returns its entry number."""
        if self._free:
            entry = self._free.pop()
            self.digests[entry] = digest
        else:
            entry = len(self.digests)
            self.digests.append(digest)
        if not self._put(entry):
            self._grow()
        return entry

    def delete(self, digest: bytes) -> None:
        slot = self._slot(digest)
        if slot >= 0:
            self.digests[self._entries[slot]] = None
            self._free.append(self._entries[slot])
            self._prints[slot] = 0

    def _put(self, entry: int) -> bool:
        fingerprint, bucket = self._place(self.digests[entry])
        for turn in range(self.MAX_MOVES):
            for at in (bucket, self._other(bucket, fingerprint)):
                for slot in range(at * self.SLOTS, (at + 1) * self.SLOTS):
                    if not self._prints[slot]:
                        self._prints[slot], self._entries[slot] = fingerprint, entry
                        return True
            # Both buckets are full: take the place of one print, which moves to its other bucket.
            slot = self._other(bucket, fingerprint) * self.SLOTS + turn % self.SLOTS
            bucket = slot // self.SLOTS
            self._prints[slot], fingerprint = fingerprint, self._prints[slot]
            self._entries[slot], entry = entry, self._entries[slot]
            bucket = self._other(bucket, fingerprint)
        return False

    def _grow(self) -> None:
        buckets = self.buckets
        while True:
            buckets *= 2
            self._clear(buckets)
            if all(self._put(entry) for entry, digest in enumerate(self.digests) if digest is not None):
                return


def _live_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One (digest, largest id, rows) per distinct digest of the partition."""
    index = DigestIndex()
    keep: list[int] = []
    size: list[int] = []
    for batch in batches:
        for digest, row_id, rows in zip(*(c.to_pylist() for c in batch.columns)):
            entry = index.find(digest)
            if entry >= 0:
                rows += size[entry]
                if row_id <= keep[entry]:
                    size[entry] = rows
                    continue
                index.delete(digest)
            entry = index.insert(digest)
            if entry == len(keep):
                keep.append(row_id)
                size.append(rows)
            else:
                keep[entry], size[entry] = row_id, rows
    live = [entry for entry, digest in enumerate(index.digests) if digest is not None]
    for start in range(0, len(live), 10_000):
        part = live[start : start + 10_000]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([index.digests[e] for e in part], pa.binary()),
                pa.array([keep[e] for e in part], pa.int64()),
                pa.array([size[e] for e in part], pa.int64()),
            ],
            ["digest", "keep_id", "group_size"],
        )


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Only ids and digests are stored and shuffled, never texts.
    """
    digests = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(text_or_empty(text_col), 256)).alias("digest")
        )
    )
    entries = digests.select("digest", F.coalesce("doc_id", F.lit(_NO_ID)).alias("keep_id"), F.lit(1).cast("long"))
    live = entries.mapInArrow(_live_entries, _ENTRY).repartition("digest").mapInArrow(_live_entries, _ENTRY)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.nullif("keep_id", F.lit(_NO_ID)))
    return (
        digests.join(live.filter("group_size > 1"), "digest", "left")
        .withColumn("keep_id", keep_id)
        .select(
            F.col("doc_id").alias(id_col),
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    marked = materialize(mark_exact_duplicates(docs, id_col, text_col))
    gone, digest = unused_name(docs, "gone_id"), unused_name(docs, "gone_sha256")
    dropped = marked.filter("not kept").select(F.col(id_col).alias(gone), F.col("text_sha256").alias(digest)).distinct()
    same = (F.sha2(text_or_empty(docs[text_col]), 256) == F.col(digest)) & docs[id_col].eqNullSafe(F.col(gone))
    left = docs.join(dropped.hint("shuffle_hash"), same, "left_anti")
    repeated = marked.filter("kept and group_size > 1").groupBy(id_col, "text_sha256").count().filter("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates([id_col, text_col])
