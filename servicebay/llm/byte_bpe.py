"""Byte-level BPE encoding and decoding by a published rank file.

A text longer than a chunk is cut into chunks that overlap.  Each chunk is split into pre-tokens on
its own, in any task.  Inside an overlap the two neighbours soon agree on a boundary, and from a
common boundary on they agree on all that follow, because the split pattern never looks back.  The
text is cut again at those boundaries, the pieces are encoded in parallel, and their ids are put
together in order.  Where neighbours find no common boundary (a single pre-token longer than the
overlap) they are joined before they are encoded.  A text that fits one chunk is its own piece.

Decoding concatenates the bytes of the ids; ids of any text give back exactly its UTF-8 bytes.

Defined cases: a null or empty text has no ids and decodes to no bytes; rows may repeat, and ids of
documents are never used; an empty table gives an empty result; other columns pass through.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import text_or_empty, unused_name

#: Pre-tokens of the published byte-level vocabularies that come as rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
#: The pattern decides on a boundary by at most this many characters after it.
_LOOK_AHEAD = 4


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=4)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes end to end by id, with the start and length of each."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    lengths = np.array([len(t) for t in ordered], np.int64)
    return np.frombuffer(b"".join(ordered), np.uint8), np.cumsum(lengths) - lengths, lengths


def read_ranks(path: str) -> bytes:
    """The rank file, read once by the caller; it travels to the executors with the functions below."""
    with open(path, "rb") as file:
        return file.read()


def encode_text(ranks: bytes, text: str | Column, pattern: str = SPLIT_PATTERN) -> Column:
    """Ids of a text, as an array of integers, encoded where the row lies."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks, pattern)
        ids = [np.array(encoding.encode_ordinary(t), np.int32) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return encode(text_or_empty(text))


def decode_ids(ranks: bytes, ids: str | Column) -> Column:
    """The bytes that an array of ids stands for."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        data, starts, lengths = _token_bytes(ranks)
        out = []
        for row in lists:
            own = row.values.to_numpy() if row.is_valid else np.empty(0, np.int32)
            sizes = lengths[own]
            before = np.cumsum(sizes) - sizes
            out.append(data[np.repeat(starts[own] - before, sizes) + np.arange(sizes.sum())].tobytes())
        return pa.array(out, pa.binary())

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def _boundaries(pattern: str, text: str | Column) -> Column:
    """Starts of the pre-tokens of a chunk that lie in its first and in its last overlap.

    Both count from the beginning of their overlap.
    """

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def split(chunks: pa.Array) -> pa.Array:
        import regex

        compiled = regex.compile(pattern)
        rows = []
        for chunk in chunks.to_pylist():
            starts = np.array([m.start() for m in compiled.finditer(chunk)], np.int64)
            trusted = starts[starts < len(chunk) - _LOOK_AHEAD]
            rows.append(
                {
                    "head": trusted[trusted < OVERLAP_CHARS].tolist(),
                    "tail": (trusted[trusted >= CHUNK_CHARS] - CHUNK_CHARS).tolist(),
                }
            )
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return split(text)


def _pieces(texts: DataFrame, pattern: str) -> DataFrame:
    """Cuts each text (``key``, ``text``) at boundaries of pre-tokens into ``piece`` numbers and texts."""
    cores = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))
    chunks = (
        texts.select("key", cores.alias("cores"))
        .select(
            "key",
            F.posexplode(
                F.transform(
                    "cores",
                    lambda core, i: F.struct(
                        core.alias("core"),
                        F.coalesce(F.left(F.get("cores", i + 1), F.lit(OVERLAP_CHARS)), F.lit("")).alias("next"),
                    ),
                )
            ).alias("chunk", "part"),
        )
        .repartition("key", "chunk")
        .select("key", "chunk", "part.core", "part.next")
    )
    order = Window.partitionBy("key").orderBy("chunk")
    marked = chunks.withColumn("starts", _boundaries(pattern, F.concat("core", "next")))
    common = F.array_min(F.array_intersect("starts.head", F.lag("starts.tail").over(order)))
    cut = (
        marked.withColumn("cut", F.when(F.col("chunk") == 0, 0).otherwise(common))
        .withColumn("piece", F.count("cut").over(order))
        .withColumn("until", F.coalesce(F.lead("cut").over(order), F.lit(0)))
        .withColumn(
            "text",
            F.concat(
                F.expr("substring(core, coalesce(cut, 0) + 1)"),
                F.expr("left(next, until)"),
            ),
        )
    )
    parts = F.array_sort(F.collect_list(F.struct("chunk", "text")))
    return cut.groupBy("key", "piece").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))


def encode_documents(
    docs: DataFrame,
    ranks: bytes,
    text_col: str = "text",
    ids_col: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Adds the ids of every whole text as ``ids_col``, in place of a column that already has this name.

    Equal long texts are encoded once; texts within one chunk stay in their partition.
    """
    docs = docs.drop(ids_col)
    length = F.length(text_or_empty(text_col))
    short = docs.filter(length <= CHUNK_CHARS).withColumn(ids_col, encode_text(ranks, text_col, pattern))
    key = unused_name(docs, "text_key")
    long = docs.filter(length > CHUNK_CHARS).withColumn(key, F.sha2(F.col(text_col), 256))
    distinct = long.select(F.col(key).alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"])
    encoded = _pieces(distinct, pattern).select("key", "piece", encode_text(ranks, "text", pattern).alias("ids"))
    joined = encoded.groupBy(F.col("key").alias(key)).agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda p: p["ids"])).alias(ids_col)
    )
    return short.unionByName(long.join(joined, key).drop(key))
