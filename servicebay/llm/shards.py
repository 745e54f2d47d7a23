"""Numbers per key for a whole corpus, when no machine can hold all keys.

Documents are dealt into shards of bounded size.  Each shard lists its distinct 64-bit keys in order
with a count; buckets, which are equal ranges of keys, add the counts up over all shards; and every
shard gets back the totals in the order of its own list.  A frequent key is one number per shard, and
there are never more rows than keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

COUNTS = "shard long, bucket long, keys binary, counts binary"
TOTALS = "shard long, bucket long, counts binary"
MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = 0xD1342543DE82EF95


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * MIX
    return keys ^ (keys >> np.uint64(29))


class SpanHashes:
    """Hashes of any span of a run of bytes, by running sums of a polynomial over the bytes.

    Dividing by the power at its begin makes a span's hash independent of its place.
    """

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, STEP, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mixed(np.arange(1, 257, dtype=np.uint64))[data] * powers[:-1], out=self._sums[1:])
        self._inverse = np.full(len(data) + 1, pow(STEP, -1, 2**64), np.uint64)
        self._inverse[0] = 1
        np.multiply.accumulate(self._inverse, out=self._inverse)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[begin]) * self._inverse[begin] + (end - begin).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by begin."""
        return mixed((self._sums[length:] - self._sums[:-length]) * self._inverse[:-length])


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with the lowest bytes of all first, so that high zeros take no room."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(planes.tobytes(), 1)


def expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def squeeze_keys(keys: np.ndarray) -> bytes:
    """Like :func:`squeeze`, for keys in ascending order."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def expand_keys(data: bytes) -> np.ndarray:
    return np.cumsum(expand(data), dtype=np.uint64)


def bucket_slices(keys: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """Number, begin and end of each bucket that occurs in sorted keys."""
    width = np.uint64(((1 << 64) - 1) // buckets)
    found, begins = np.unique(keys // width, return_index=True)
    return list(zip(found.tolist(), begins.tolist(), [*begins[1:].tolist(), len(keys)]))


def count_rows(
    shard: int, keys: np.ndarray, counts: np.ndarray, buckets: int, first_bucket: int = 0, together: int = 0
) -> pa.Table:
    """A shard's list, as rows of ``COUNTS``.

    Several lists of one shard need ranges of ``buckets + 1`` bucket numbers each.  Keys that differ only in
    their lowest ``together`` bits share a bucket.
    """
    own = bucket_slices(keys >> np.uint64(together) << np.uint64(together), buckets)
    return pa.table(
        {
            "shard": pa.array([shard] * len(own), pa.int64()),
            "bucket": pa.array([first_bucket + b for b, _, _ in own], pa.int64()),
            "keys": pa.array([squeeze_keys(keys[i:j]) for _, i, j in own], pa.binary()),
            "counts": pa.array([squeeze(counts[i:j]) for _, i, j in own], pa.binary()),
        }
    )


def add_up(bucket: pa.Table) -> pa.Table:
    """Turns a bucket's counts of single shards into those of the whole corpus, as rows of ``TOTALS``."""
    keys = [expand_keys(k.as_py()) for k in bucket.column("keys")]
    counts = np.concatenate([expand(c.as_py()) for c in bucket.column("counts")])
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    totals = np.bincount(place, weights=counts)[place]
    parts = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
    return bucket.select(["shard", "bucket"]).append_column(
        "counts", pa.array([squeeze(p) for p in parts], pa.binary())
    )


def own_totals(slices: pa.Table) -> np.ndarray:
    """A shard's totals in the order of its sorted keys."""
    order = np.argsort(slices.column("bucket").to_numpy())
    parts = [expand(slices.column("counts")[int(i)].as_py()) for i in order]
    return np.concatenate([np.empty(0, np.uint64), *parts]).astype(np.int64)


def by_size(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have about ``size`` bytes together; a longer text is alone."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
