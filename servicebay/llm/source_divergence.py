"""How far the sources of a language differ in their words, and by which words.

A term is a run of letters (anything but ASCII marks, digits and white space), with A to Z in lower case.
A language keeps the terms that at least ``LEAST_DOCUMENTS`` of its documents have.  Most terms are rare, so
the kept ones are found by iceberg refinement of their prefixes:

1. Documents are packed into chunks once: the distinct terms of a chunk in byte order, and which of its
   documents has which term how often.
2. Level by level, prefixes of 8, 16, 32, ... bytes are counted by distinct documents.  Those below the
   threshold are dropped, and only terms that begin with a kept prefix go on.  The kept prefixes reach the
   tasks as a filter of fixed size; a prefix that it lets through by mistake fails the next count.
3. When no kept prefix has a longer term, the prefixes are whole terms and their counts are exact.

Occurrences of the kept terms then give every source ``p = 1 + floor(10^9 (count + 5) / (N + 5 V))`` per term, with
``N`` the occurrences of all ``V`` kept terms in it, and the whole language likewise.  Sources are compared in
blocks of terms.

Defined cases: a missing text, language or source is empty; a source without terms is compared like any
other; a language that keeps no term has differences of 0; ties go by the bytes of the item; repeated rows
count each time; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .shards import COUNTS, SpanHashes, by_size, count_rows, expand, expand_keys, mixed, squeeze
from .texts import text_or_empty

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
CHUNK_BYTES = 1 << 22
#: Counts are added up in one bucket of terms for so many chunks.
CHUNKS_PER_BUCKET = 8
FIRST_PREFIX = 8
FILTER_BITS = 1 << 24
#: Sources times terms in a block.
BLOCK_CELLS = 1 << 15

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_CHUNK = "langs array<string>, sources array<string>, terms binary, sizes binary, term binary, doc binary, times binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in by_size(batch, "text", CHUNK_BYTES):
            texts = [t.encode() for t in rows.column("text").to_pylist()]
            data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
            letter = _LETTER[data]
            edges = np.flatnonzero(np.diff(letter, prepend=False))
            begin, end = edges[::2], edges[1::2]
            doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), begin, "right")
            found = _binary_array(_LOWER[data[letter]], end - begin).dictionary_encode()
            order = pc.sort_indices(found.dictionary)
            place = np.empty(len(order), np.int64)
            place[order.to_numpy()] = np.arange(len(order))
            pairs, times = np.unique(place[found.indices.to_numpy()] * len(rows) + doc, return_counts=True)
            terms = found.dictionary.take(order)
            term, of_doc = np.divmod(pairs, len(rows))
            packed = [
                zstandard.compress(b"".join(terms.to_pylist()), 1),
                *map(squeeze, (pc.binary_length(terms).to_numpy(), term, of_doc, times)),
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    *[pa.array([rows.column(c).to_pylist()], pa.list_(pa.string())) for c in ("lang", "source")],
                    *[pa.array([column], pa.binary()) for column in packed],
                ],
                [field.split()[0] for field in _CHUNK.split(", ")],
            )


def _binary_array(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.Array:
    """Strings of bytes that lie end to end."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class _Chunk:
    """One packed chunk, and which of its terms are still in the running."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        own = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
        self.sources = own["sources"]
        self.sizes, self.term, self.doc, self.times = (
            expand(own[name]).astype(np.int64) for name in ("sizes", "term", "doc", "times")
        )
        spelled = zstandard.decompress(own["terms"])
        self.terms = _binary_array(spelled, self.sizes)
        self._ends = np.cumsum(self.sizes)
        self._hashes = SpanHashes(np.frombuffer(spelled, np.uint8))
        self.langs, lang = np.unique(np.array(own["langs"], object), return_inverse=True)
        self._lang = lang[self.doc]

    def keys(self, lang: str, length: int, terms: np.ndarray) -> np.ndarray:
        """Numbers for the prefixes of some terms in this language."""
        begin = (self._ends - self.sizes)[terms]
        name = np.frombuffer(lang.encode(), np.uint8)
        salt = mixed(SpanHashes(name).of(np.array([0]), np.array([len(name)])))
        return mixed(self._hashes.of(begin, np.minimum(begin + length, self._ends[terms])) ^ salt)

    def running(self, kept: np.ndarray | None, length: int) -> Iterator[tuple[str, np.ndarray]]:
        """Each language with the places where one of its documents has a term that begins with a kept prefix."""
        for i, lang in enumerate(self.langs):
            at = np.flatnonzero(self._lang == i)
            if kept is not None:
                passes = np.zeros(len(self.terms), bool)
                passes[self.term[at]] = True
                used = np.flatnonzero(passes)
                bit = self.keys(lang, length, used) % np.uint64(FILTER_BITS)
                passes[used] = kept[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
                at = at[passes[self.term[at]]]
            yield lang, at


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    for batch in batches:
        for row in range(len(batch)):
            yield _Chunk(batch, row)


#: Added to a prefix's documents where it has a longer term; no count of documents is that large.
_LONGER = 1 << 40


def _list_prefixes(shared, length: int, buckets: int):
    """Documents per prefix of ``length`` bytes, for terms whose shorter prefix was kept."""

    def list_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            if not len(chunk.terms):
                continue
            cut = pc.binary_slice(chunk.terms, 0, length)
            new = np.concatenate([[True], pc.not_equal(cut[1:], cut[:-1]).to_numpy(zero_copy_only=False)])
            prefix = np.cumsum(new) - 1
            first, longer = np.flatnonzero(new), np.zeros(new.sum(), bool)
            longer[prefix[chunk.sizes > length]] = True
            keys, counts = [], []
            for lang, at in chunk.running(shared and shared.value, length // 2):
                pairs = np.sort(prefix[chunk.term[at]] * len(chunk.sources) + chunk.doc[at])
                distinct = pairs[np.diff(pairs, prepend=-1) > 0]
                found, docs = np.unique(distinct // len(chunk.sources), return_counts=True)
                keys.append(chunk.keys(lang, length, first[found]))
                counts.append(docs + _LONGER * longer[found])
            keys, counts = np.concatenate(keys), np.concatenate(counts)
            order = np.argsort(keys)
            yield from count_rows(0, keys[order], counts[order], buckets).to_batches()

    return list_prefixes


def _keep(least: int):
    """The prefixes of a bucket that enough documents have."""

    def keep(bucket: pa.Table) -> pa.Table:
        keys = np.concatenate([expand_keys(k.as_py()) for k in bucket.column("keys")])
        counts = np.concatenate([expand(c.as_py()) for c in bucket.column("counts")]).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        found, begin = np.unique(keys[order], return_index=True)
        docs, longer = (np.add.reduceat(c[order], begin) for c in (counts % _LONGER, counts // _LONGER))
        kept = docs >= least
        return pa.table({"key": found[kept].view(np.int64), "longer": longer[kept] > 0})

    return keep


def _filter_of(kept: DataFrame):
    """The kept prefixes as one bit each of a table of fixed size, sent to all tasks."""
    words = (
        kept.select(
            F.floor(F.pmod("key", F.lit(FILTER_BITS)) / 64).alias("word"), F.expr("shiftleft(1L, int(pmod(key, 64L)))").alias("bit")
        )
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return kept.sparkSession.sparkContext.broadcast(table)


def _kept_terms(chunks: DataFrame, buckets: int, least: int) -> tuple[DataFrame, object, int]:
    """``key`` of all kept terms, and the filter and prefix length that let them through."""
    shared, length = None, FIRST_PREFIX
    while True:
        kept = materialize(
            chunks.mapInArrow(_list_prefixes(shared, length, buckets), COUNTS)
            .groupBy("bucket")
            .applyInArrow(_keep(least), "key long, longer boolean")
        )
        shared = _filter_of(kept)
        if kept.filter("longer").isEmpty():
            return kept.select("key"), shared, length
        length *= 2


_SENT = "lang string, bucket long, terms array<binary>, keys binary, sources array<string>, source binary, term binary, times binary"


def _send_terms(shared, length: int, buckets: int):
    """A chunk's occurrences of the remaining terms by source, packed by language and bucket of terms."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            names, source = np.unique(np.array(chunk.sources, object), return_inverse=True)
            for lang, at in chunk.running(shared.value, length):
                used = np.unique(chunk.term[at])
                keys = chunk.keys(lang, length, used)
                order = np.argsort(keys % np.uint64(buckets), kind="stable")
                used, keys = used[order], keys[order]
                rank = np.zeros(len(chunk.terms), np.int64)
                rank[used] = np.arange(len(used))
                pairs, place = np.unique(rank[chunk.term[at]] * len(names) + source[chunk.doc[at]], return_inverse=True)
                times = np.bincount(place, weights=chunk.times[at], minlength=len(pairs)).astype(np.int64)
                term, of_source = np.divmod(pairs, len(names))
                found, begin = np.unique(keys % np.uint64(buckets), return_index=True)
                for bucket, i, j in zip(found.tolist(), begin.tolist(), [*begin[1:].tolist(), len(used)]):
                    own = slice(*np.searchsorted(term, [i, j]))
                    row = {
                        "lang": lang,
                        "bucket": bucket,
                        "terms": chunk.terms.take(pa.array(used[i:j])),
                        "keys": keys[i:j].tobytes(),
                        "sources": names.tolist(),
                        "source": squeeze(of_source[own]),
                        "term": squeeze(term[own] - i),
                        "times": squeeze(times[own]),
                    }
                    types = [pa.string(), pa.int64(), pa.list_(pa.binary()), pa.binary(), pa.list_(pa.string())] + 3 * [pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    return send


def _add_terms(bucket: pa.Table) -> pa.Table:
    """Occurrences in the whole corpus, by source and term."""
    terms = pa.chunked_array([t.values for t in bucket.column("terms")]).combine_chunks().dictionary_encode()
    names = pa.chunked_array([s.values for s in bucket.column("sources")]).combine_chunks().dictionary_encode()
    keys = np.zeros(len(terms.dictionary), np.int64)
    keys[terms.indices.to_numpy()] = np.frombuffer(b"".join(bucket.column("keys").to_pylist()), np.int64)

    def places(column: str, lists: str, coded: pa.DictionaryArray) -> np.ndarray:
        sizes = [len(v) for v in bucket.column(lists)]
        before = np.cumsum([0, *sizes[:-1]])
        own = [expand(v.as_py()).astype(np.int64) + b for v, b in zip(bucket.column(column), before)]
        return coded.indices.to_numpy()[np.concatenate(own)].astype(np.int64)

    pairs = places("source", "sources", names) * len(keys) + places("term", "terms", terms)
    found, place = np.unique(pairs, return_inverse=True)
    times = np.bincount(place, weights=np.concatenate([expand(t.as_py()) for t in bucket.column("times")]))
    source, term = np.divmod(found, len(keys))
    return pa.table(
        {
            "lang": pa.array([bucket.column("lang")[0].as_py()] * len(found), pa.string()),
            "source": names.dictionary.take(pa.array(source)),
            "term": terms.dictionary.take(pa.array(term)).cast(pa.string()),
            "key": keys[term],
            "times": times.astype(np.int64),
        }
    )


def _likelihood(times: Column | str, total: str, kinds: str) -> Column:
    """``1 + floor(10^9 (times + 5) / (total + 5 kinds))``, exact for any count."""
    exact = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")
    above = (exact(times) + F.lit(5)) * F.lit(1_000_000_000)
    return F.call_function("div", above, exact(total) + exact(kinds) * F.lit(5)) + 1


def _compare(block: pa.Table) -> pa.Table:
    """Sums over a block's terms of the differences between any two sources of a language."""
    names = np.array(block.column("source").to_pylist(), object)
    sources, source = np.unique(names, return_inverse=True)
    whole = block.column("term").is_null().to_numpy()
    p = block.column("p").to_numpy()
    terms = block.column("term").filter(pa.array(~whole)).combine_chunks().dictionary_encode()
    table = np.zeros((len(sources), len(terms.dictionary)), np.int64)
    table[source[whole]] = p[whole][:, None]  # what a source gives a term that it does not have
    table[source[~whole], terms.indices.to_numpy()] = p[~whole]
    sums = np.stack([np.abs(table - own).sum(axis=1) for own in table])
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table(
        {
            "lang": pa.array([block.column("lang")[0].as_py()] * len(one), pa.string()),
            "source": pa.array(sources[one], pa.string()),
            "item": pa.array(sources[other], pa.string()),
            "value": pa.array(sums[one, other], pa.int64()),
        }
    )


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, the largest value first.

    Part ``pair`` has every other source of the language, with the sum of differences over all kept terms.
    Part ``term`` has the terms that a source uses more than its language does, by how much, up to ``top_terms``.
    """
    rows = docs.select(
        text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source"), text_or_empty(text_col).alias("text")
    )
    chunks = materialize(rows.mapInArrow(_pack, _CHUNK))
    buckets = chunks.count() // CHUNKS_PER_BUCKET + 1
    kept, shared, length = _kept_terms(chunks, buckets, least_documents)
    counts = materialize(
        chunks.mapInArrow(_send_terms(shared, length, buckets), _SENT)
        .groupBy("lang", "bucket")
        .applyInArrow(_add_terms, "lang string, source string, term string, key long, times long")
        .join(kept, "key")
        .drop("key")
    )
    kinds = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("kinds"))
    totals = counts.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = materialize(
        rows.select("lang", "source").distinct().join(kinds, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
    )
    own = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", _likelihood("times", "total", "kinds").alias("p"))

    # Every source meets every other one of its language in each block of terms.
    sizes = groups.groupBy("lang").agg((F.ceil(F.count("*") * F.first("kinds") / BLOCK_CELLS)).cast("long").alias("blocks"))
    blocks = F.greatest("blocks", F.lit(1).cast("long"))
    absent = groups.join(sizes, "lang").select(
        "lang",
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
        "source",
        F.lit(None).cast("string").alias("term"),
        F.when(F.col("kinds") > 0, _likelihood(F.lit(0), "total", "kinds")).otherwise(0).cast("long").alias("p"),
    )
    present = own.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), blocks).cast("long").alias("block"), "source", "term", "p")
    compared = (
        absent.unionByName(present)
        .groupBy("lang", "block")
        .applyInArrow(_compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )

    whole = counts.groupBy("lang", "term").agg(F.sum("times").alias("times"))
    all_times = counts.groupBy("lang").agg(F.sum("times").alias("total"))
    common = whole.join(all_times, "lang").join(kinds, "lang").select("lang", "term", _likelihood("times", "total", "kinds").alias("q"))
    typical = own.join(common, ["lang", "term"]).filter("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", compared).unionByName(ranked("term", typical).filter(F.col("rank") <= top_terms))
