"""Removes passages of 50 bytes or more that an earlier document already has.

Which passages repeat is read off Burrows-Wheeler transforms.  Sorting the suffixes of a whole corpus
in one place does not scale, so the passages that must be compared are first brought together:

1. The hashes of the 20-byte strings in a 50-byte window have a smallest one, its anchor.  Equal
   windows have equal anchors, wherever they stand.  Neighbouring windows with one anchor form a
   passage.  A count over all shards of documents (see ``shards``) finds the anchors that two documents
   share; no other window can repeat.
2. Passages with a shared anchor meet in buckets, each distinct passage once per shard, with its
   smallest document id.  A passage whose anchor has no second, different passage needs no sorting.
3. The others are dealt into halves.  Each half gets its own transform, and the two are merged by
   refining how they interleave: every turn extends the order by one character, taken from the
   transforms, and marks where neighbours begin to differ.  No suffix is sorted again.  After 50 turns
   each unmarked interval is one repeated string, with the smallest id of its documents.
4. Every shard gets the smallest ids for its own passages and removes what has a smaller one than the
   document itself.

Matches are exact up to 64-bit hashes of anchors and passages; they never cross documents and are judged
on the input.

Defined cases: a null or empty text has no bytes; a null id counts as larger than all others; rows that
repeat an id do not remove each other's bytes; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shards import COUNTS, TOTALS, SpanHashes, add_up, bucket_slices, count_rows, expand, mixed, own_totals, squeeze
from .texts import text_or_empty

MIN_BYTES = 50
ANCHOR_BYTES = 20
SHARD_BYTES = 8_000_000
#: Buckets per shard in which passages meet; many small ones fill all tasks evenly.
BUCKETS_PER_SHARD = 4
#: Bytes of passages whose transforms are merged at a time, so that they fit a processor's cache;
#: passages of one anchor stay together.
MERGE_BYTES = 100_000
#: UTF-8 never uses this byte; it stands for byte 0, which ends a passage in the transforms.
_ZERO = 0xF8
_NO_ID = 2**63 - 1


@dataclass
class Passages:
    """Texts of one batch end to end, and their passages."""

    data: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    begin: np.ndarray
    end: np.ndarray  # one after the last window's begin
    anchor: np.ndarray
    row: np.ndarray
    hashes: SpanHashes | None

    def keys(self, chosen: np.ndarray) -> np.ndarray:
        return self.hashes.of(self.begin[chosen], self.end[chosen] + MIN_BYTES - 1)


def _passages(shard: pa.Table, limit: int = 1_000_000) -> Iterator[Passages]:
    """Batches of about ``limit`` bytes, always in the same order."""
    ids = shard.column("id").to_numpy()
    texts = shard.column("text")
    sizes = np.concatenate([pc.binary_length(c).to_numpy(zero_copy_only=False) for c in texts.chunks])
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ids):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        data = np.frombuffer(b"".join(v.as_buffer() for v in texts.slice(start, stop - start)), np.uint8)
        yield _cut(data, total[start:stop] - before, ids[start:stop])
        start = stop


def _cut(data: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> Passages:
    hashes = SpanHashes(data)
    nothing = np.empty(0, np.int64)
    if len(data) < MIN_BYTES:
        return Passages(data, ends, ids, nothing, nothing, nothing.view(np.uint64), nothing, hashes)
    low, span = hashes.of_length(ANCHOR_BYTES), 1
    want = MIN_BYTES - ANCHOR_BYTES + 1
    while span < want:  # smallest of 2, 4, 8, ... neighbours, then of exactly as many as wanted
        step = min(span, want - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    inside = np.ones(len(low), bool)
    for back in range(1, MIN_BYTES):  # windows that would reach into the next text
        late = ends - back
        inside[late[(late >= 0) & (late < len(low))]] = False
    changes = np.diff(low, prepend=~low[:1]) != 0
    changes |= np.diff(inside, prepend=False)
    changes[ends[ends < len(low)]] = True
    begin = np.flatnonzero(changes)
    end = np.append(begin[1:], len(low))
    kept = inside[begin]
    begin, end = begin[kept], end[kept]
    # The smallest of many hashes is small; mixed again, anchors fill all buckets evenly.
    return Passages(data, ends, ids, begin, end, mixed(low[begin]), np.searchsorted(ends, begin, "right"), hashes)


def _list_anchors(buckets: int):
    """For each anchor of a shard, 1 if one document has it and 2 if several do."""

    def list_anchors(shard: pa.Table) -> pa.Table:
        anchors, rows, before = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
        for part in _passages(shard):
            anchors.append(part.anchor)
            rows.append(part.row + before)
            before += len(part.ends)
        keys, place = np.unique(np.concatenate(anchors), return_inverse=True)
        first, last = np.full(len(keys), before), np.full(len(keys), -1)
        np.minimum.at(first, place, np.concatenate(rows))
        np.maximum.at(last, place, np.concatenate(rows))
        return count_rows(shard.column("shard")[0].as_py(), keys, 1 + (first < last), buckets)

    return list_anchors


def _share_passages(buckets: int):
    """The distinct passages of a shard whose anchors several documents have."""

    def share(shard: pa.Table, slices: pa.Table) -> pa.Table:
        parts = list(_passages(shard))
        keys = [part.keys(np.arange(len(part.begin))) for part in parts]
        for part in parts:
            part.hashes = None  # several times the size of the texts, and no longer needed
        place = np.unique(np.concatenate([part.anchor for part in parts]), return_inverse=True)[1]
        shared = np.split((own_totals(slices) > 1)[place], np.cumsum([len(k) for k in keys])[:-1])
        found: list[tuple] = []
        for part, all_keys, is_shared in zip(parts, keys, shared):
            chosen = np.flatnonzero(is_shared)
            own, first = np.unique(all_keys[chosen], return_index=True)
            smallest = np.full(len(own), _NO_ID)
            np.minimum.at(smallest, np.searchsorted(own, all_keys[chosen]), part.ids[part.row[chosen]])
            sample, data = chosen[first], part.data.tobytes()
            ends = (part.end[sample] + MIN_BYTES - 1).tolist()
            texts = np.empty(len(own), object)
            texts[:] = [data[b:e] for b, e in zip(part.begin[sample].tolist(), ends)]
            found.append((own, part.anchor[sample], smallest, texts))
        keys, anchor, smallest, texts = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((smallest, keys, anchor))
        first = order[np.diff(keys[order], prepend=~keys[order][:1]) != 0]
        own = bucket_slices(anchor[first], buckets) if len(first) else []
        rows = [first[i:j] for _, i, j in own]
        return pa.table(
            {
                "shard": pa.array([shard.column("shard")[0].as_py()] * len(own), pa.int64()),
                "bucket": pa.array([b for b, _, _ in own], pa.int64()),
                "anchors": pa.array([squeeze(np.diff(anchor[r], prepend=np.uint64(0))) for r in rows], pa.binary()),
                "smallest": pa.array([squeeze(smallest[r]) for r in rows], pa.binary()),
                "sizes": pa.array([squeeze(np.array([len(t) for t in texts[r]])) for r in rows], pa.binary()),
                "passages": pa.array([b"".join(texts[r]) for r in rows], pa.binary()),
            }
        )

    return share


_SHARED = "shard long, bucket long, anchors binary, smallest binary, sizes binary, passages binary"


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of some texts, each ended by 0, and the place of every suffix.

    Suffixes are in order of at least their first ``MIN_BYTES`` characters, read around the end of
    their text.
    """
    ended = np.frombuffer(b"\0".join(t.replace(b"\0", bytes([_ZERO])) for t in texts) + b"\0", np.uint8)
    last = np.flatnonzero(ended == 0)
    first = np.concatenate([[0], last[:-1] + 1])
    following = np.arange(1, len(ended) + 1)
    following[last] = first
    previous = np.arange(-1, len(ended) - 1)
    previous[first] = last
    rank, known = ended.astype(np.int64), 1
    while known < MIN_BYTES:  # two ranks by some characters make a rank by twice as many
        pairs = rank * (len(ended) + 256) + rank[following]
        order = np.argsort(pairs)
        rank[order] = np.cumsum(np.diff(pairs[order], prepend=-1) != 0)
        following, known = following[following], 2 * known
    return ended[previous[order]], order


def merge(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interleaves two transforms: which of them each suffix is from, and where new strings begin.

    The second array marks suffixes that differ from the one before in their first ``MIN_BYTES``
    characters.
    """
    letters = np.concatenate([first, second])
    # Where each suffix of a half goes when the character before it is put in front.
    longer = np.empty(len(letters), np.int32)
    longer[np.argsort(first, kind="stable")] = np.arange(len(first))
    longer[len(first) + np.argsort(second, kind="stable")] = np.arange(len(first), len(letters))
    changes = np.diff(np.sort(letters)) != 0
    place, group = np.arange(len(letters), dtype=np.int32), np.zeros(len(letters), np.int32)
    begins = np.ones(len(letters), bool)
    for _ in range(MIN_BYTES):
        order = np.argsort(letters[place], kind="stable")
        place, group = longer[place[order]], group[order]
        np.not_equal(group[1:], group[:-1], out=begins[1:])
        begins[1:] |= changes
        group = np.cumsum(begins, dtype=np.int32)
    return place >= len(first), begins


def _smallest_by_window(texts: list[bytes], smallest: np.ndarray) -> np.ndarray:
    """For each window of each passage, the smallest id of the passages that contain its string."""
    half = (len(texts) + 1) // 2
    halves = [transform(texts[:half]), transform(texts[half:])]
    side, begins = merge(halves[0][0], halves[1][0])
    sizes = np.array([len(t) + 1 for t in texts])
    place = np.empty(len(side), np.int64)
    place[~side], place[side] = halves[0][1], halves[1][1] + sizes[:half].sum()
    ids = np.repeat(smallest, sizes)[place]
    starts = np.flatnonzero(begins)
    found = np.empty(len(side), np.int64)
    found[place] = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(side))))
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(side))
    return found[left > MIN_BYTES]


def _compare(bucket: pa.Table) -> pa.Table:
    """Smallest ids for all windows of a bucket's passages, for each shard that sent them."""
    texts = [p.as_py() for p in bucket.column("passages")]
    sizes = [expand(s.as_py()).astype(np.int64) for s in bucket.column("sizes")]
    sent = [SpanHashes(np.frombuffer(t, np.uint8)).of(np.cumsum(n) - n, np.cumsum(n)) for t, n in zip(texts, sizes)]
    data, length = b"".join(texts), np.concatenate(sizes)
    begin = np.cumsum(length) - length
    anchor = np.concatenate([np.cumsum(expand(a.as_py()), dtype=np.uint64) for a in bucket.column("anchors")])
    smallest = np.concatenate([expand(s.as_py()) for s in bucket.column("smallest")]).astype(np.int64)
    order = np.lexsort((smallest, np.concatenate(sent), anchor))
    key = np.concatenate(sent)[order]
    first = order[np.diff(key, prepend=~key[:1]) != 0]  # each distinct passage, with its smallest id
    windows = length[first] - MIN_BYTES + 1
    offsets = np.concatenate([[0], np.cumsum(windows)])
    found = np.repeat(smallest[first], windows)
    edges = np.flatnonzero(np.diff(anchor[first], prepend=~anchor[first][:1]) != 0)
    group_size = np.diff(np.append(edges, len(first)))
    several = np.repeat(group_size > 1, group_size)
    chosen = np.flatnonzero(several)
    size = np.cumsum(windows[chosen] + MIN_BYTES)
    part = size // MERGE_BYTES
    # A group goes where its last passage would, so that it is never divided.
    group = np.repeat(np.arange(len(edges)), group_size)[chosen]
    part = part[np.searchsorted(group, group, "right") - 1] if len(chosen) else part
    for own in np.split(chosen, np.flatnonzero(np.diff(part)) + 1) if len(chosen) else []:
        texts = [data[begin[i] : begin[i] + length[i]] for i in first[own]]
        places = np.repeat(offsets[own] - np.cumsum(windows[own]) + windows[own], windows[own])
        found[places + np.arange(windows[own].sum())] = _smallest_by_window(texts, smallest[first[own]])
    by_key = np.argsort(np.concatenate(sent)[first])
    distinct = np.concatenate(sent)[first][by_key]
    rows = []
    for keys in sent:
        own = by_key[np.searchsorted(distinct, keys)]
        places = np.repeat(offsets[own] - np.cumsum(windows[own]) + windows[own], windows[own])
        rows.append((keys.tobytes(), squeeze(windows[own]), squeeze(found[places + np.arange(windows[own].sum())])))
    keys, counts, smallest_ids = zip(*rows)
    return pa.table(
        {
            "shard": bucket.column("shard"),
            "keys": pa.array(keys, pa.binary()),
            "windows": pa.array(counts, pa.binary()),
            "smallest": pa.array(smallest_ids, pa.binary()),
        }
    )


def _remove(shard: pa.Table, slices: pa.Table) -> pa.Table:
    keys = np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(k.as_py(), np.uint64) for k in slices.column("keys"))])
    windows = np.concatenate([np.empty(0, np.uint64), *(expand(w.as_py()) for w in slices.column("windows"))]).astype(np.int64)
    smallest = np.concatenate([np.empty(0, np.uint64), *(expand(s.as_py()) for s in slices.column("smallest"))]).astype(np.int64)
    order = np.argsort(keys)
    offsets = np.cumsum(windows) - windows
    tables = []
    for part in _passages(shard):
        repeated = np.zeros(len(part.data) + 1, np.int64)
        if len(keys):
            own = part.keys(np.arange(len(part.begin)))
            place = order[np.minimum(np.searchsorted(keys, own, sorter=order), len(keys) - 1)]
            chosen = np.flatnonzero(keys[place] == own)
            count = windows[place[chosen]]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            earlier = smallest[np.repeat(offsets[place[chosen]], count) + step]
            mine = np.repeat(part.ids[part.row[chosen]], count)
            at = (np.repeat(part.begin[chosen], count) + step)[earlier < mine]
            size = len(repeated)
            repeated = np.bincount(at, minlength=size) - np.bincount(at + MIN_BYTES, minlength=size)
        gone = np.cumsum(repeated[:-1]) > 0
        starts = np.concatenate([[0], part.ends[:-1]])
        opens = gone & ~np.concatenate([[False], gone[:-1]])
        opens[starts[starts < len(gone)]] |= gone[starts[starts < len(gone)]]
        closes = gone & ~np.concatenate([gone[1:], [False]])
        last = part.ends[part.ends > 0] - 1
        closes[last] |= gone[last]
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        row = np.searchsorted(part.ends, begin, "right")
        spans = pa.StructArray.from_arrays([pa.array(begin - starts[row]), pa.array(end - begin)], ["start", "length"])
        cuts = np.concatenate([[0], np.searchsorted(row, np.arange(len(starts)), "right")])
        tables.append(
            pa.table(
                {
                    "id": part.ids,
                    "n_bytes": part.ends - starts,
                    "removed": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans),
                    "kept": pa.array(
                        [part.data[a:b][~gone[a:b]].tobytes() for a, b in zip(starts, part.ends)], pa.binary()
                    ),
                }
            )
        )
    return pa.concat_tables(tables)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``n_bytes``, ``removed`` and ``kept``.

    ``removed`` lists the longest removed runs of bytes (start, length); ``kept`` has all other bytes.
    """
    text = text_or_empty(text_col)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), text.cast("binary").alias("text"))
    by_shard = texts.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(shards))).groupBy("shard")
    anchors = by_shard.applyInArrow(_list_anchors(shards), COUNTS).groupBy("bucket").applyInArrow(add_up, TOTALS)
    shared = by_shard.cogroup(anchors.groupBy("shard")).applyInArrow(_share_passages(shards * BUCKETS_PER_SHARD), _SHARED)
    compared = shared.groupBy("bucket").applyInArrow(_compare, "shard long, keys binary, windows binary, smallest binary")
    found = by_shard.cogroup(compared.groupBy("shard")).applyInArrow(
        _remove, "id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
    )
    return found.select(F.nullif("id", F.lit(_NO_ID)).alias(id_col), "n_bytes", "removed", "kept")
