"""N-gram Jaccard join: texts whose sets of five-word shingles are at least 0.8 alike.

1. Texts with the same words in the same order form one class; only classes are compared.
2. An LSH forest finds the candidates (Bawa et al.).  In each of its trees a class has a label of
   ``MAX_PREFIX`` MinHash values, one byte each and the first one highest, so labels in order are a
   prefix trie and a prefix is a shift.  Two classes are candidates when they share a prefix in any
   tree.  Matching starts at the whole label and shortens the prefix until the least similar pair
   that a class can link with is found with the target recall (:func:`prefix_length`): classes too
   small to link with anything but an equal set keep the whole label.
3. Classes that shared prefixes connect form blocks.  A block's shingle sets meet in tiles of bounded
   size.  There the trees are sorted again, and only classes next to each other under a common prefix
   are verified, on their full sets.
4. A tile returns, per class, the number of its links and one connection, so a group of copies gives
   rows in proportion to its size although all its pairs are verified.
5. Verified links connect classes into groups.  The id of a group is its smallest document id.

Defined cases: a null or empty text, or one without words, has no shingles and no links; a text of
one to four words has one shingle of them all; rows that repeat an id or a text share a class; a
null id counts as larger than all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .texts import let, unused_name, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 24
#: MinHash values in a label; a label is one 64-bit number.
MAX_PREFIX = 8
TARGET_RECALL = 0.9999
#: Shingles and prefixes on each side of a tile; both sides of one tile fit easily into a task's memory.
TILE_SHINGLES = 1_000_000
#: Small components are packed into tiles of about this part of that size: more of them keep more cores busy.
PACKED_PART = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(similarity: float, trees: int = TREES, recall: float = TARGET_RECALL) -> int:
    """The longest prefix with which pairs of this similarity are found with this recall."""
    for length in range(MAX_PREFIX, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def _shingles(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of ``length`` words of all rows end to end, and where each row begins and ends.

    ``words`` holds one list of word hashes per row.
    """
    offsets = words.offsets.to_numpy().astype(np.int64)
    values = words.values.to_numpy(zero_copy_only=False).view(np.uint64)
    counts = np.diff(offsets)
    windows = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - offsets[:-1], windows)
    last = np.repeat(offsets[1:], windows)
    hashed = np.zeros(len(at), np.uint64)
    for step in range(length):
        inside = at + step < last
        word = np.where(inside, values[np.minimum(at + step, len(values) - 1)], 0) if len(values) else hashed
        hashed = (hashed ^ word) * _MIX
        hashed ^= hashed >> np.uint64(29)
    return hashed, ends


def _labels(hashed: np.ndarray, ends: np.ndarray, trees: int) -> np.ndarray:
    """Label of every row in every tree; zero for rows without shingles."""
    out = np.zeros((len(ends) - 1, trees), np.uint64)
    filled = np.flatnonzero(np.diff(ends))
    ends = np.append(ends[filled], ends[-1])
    start = 0
    while start < len(filled):  # groups of rows whose shingles fit the processor's cache
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + 60_000, "right")) - 1)
        own = hashed[ends[start] : ends[stop]]
        begins = ends[start:stop] - ends[start]
        small = (own >> np.uint64(32)).astype(np.uint32)
        draw = np.random.default_rng(20_240_229)
        for tree in range(trees):
            label = np.zeros(stop - start, np.uint64)
            for _ in range(MAX_PREFIX):
                factor, shift = draw.integers(0, 2**32, 2, dtype=np.uint32)
                values = small * (factor | np.uint32(1))
                values += shift
                values ^= values >> np.uint32(15)
                values *= np.uint32(0x2C1B3C6D)
                least = np.minimum.reduceat(values, begins) * np.uint32(0x9E3779B1)
                label = (label << np.uint64(8)) | (least >> np.uint32(24))
            out[filled[start:stop], tree] = label
        start = stop
    return out


def _sketch(trees: int, similarity: float, length: int, shingle_words: int):
    """Shingle count of each row, and its labels cut to the prefixes by which it is matched."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed, ends = _shingles(batch.column("words"), shingle_words)
            sizes = np.diff(ends)
            whole = sizes < similarity * (sizes + 1)  # one shingle more or less is too much: only equal sets link
            cut = np.where(whole, 0, 8 * (MAX_PREFIX - length)).astype(np.uint64)[:, None]
            prefixes = (_labels(hashed, ends, trees) >> cut << cut).view(np.int64)
            offsets = pa.array(np.arange(0, prefixes.size + 1, trees), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("class"),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(prefixes.ravel())),
                ],
                ["id", "class", "shingles", "prefixes"],
            )

    return sketch


class _Forest:
    """The trees of one tile: rows in the order of their prefixes, equal prefixes next to each other."""

    def __init__(self, prefixes: np.ndarray):
        self._order = np.argsort(prefixes, axis=0, kind="stable").T.copy()
        self._place = np.empty_like(self._order)
        self._stop = np.empty_like(self._order)
        for tree, order in enumerate(self._order):
            own = prefixes[order, tree]
            ends = np.append(np.flatnonzero(own[1:] != own[:-1]) + 1, len(own))
            self._place[tree, order] = np.arange(len(own))
            self._stop[tree, order] = np.repeat(ends, np.diff(ends, prepend=0))
        self._last_seen = np.full(len(prefixes), -1)
        self.matched = np.flatnonzero((self._stop - self._place > 1).any(axis=0))

    def later_matches(self, row: int) -> np.ndarray:
        """Rows after this one that share its prefix in any tree, each once."""
        found = []
        places, stops = self._place[:, row], self._stop[:, row]
        for tree in np.flatnonzero(stops - places > 1):
            others = self._order[tree, places[tree] + 1 : stops[tree]]
            new = others[self._last_seen[others] != row]
            self._last_seen[new] = row
            found.append(new)
        return np.concatenate(found)


def _roots(parents: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The row at the end of each row's chain of parents."""
    while (parents[rows] != rows).any():
        rows = parents[rows]
    return rows


def one_per_class(tile: pa.Table) -> pa.Table:
    """The rows of a tile in the order of their classes, each class once."""
    tile = tile.combine_chunks()
    return tile.take(pa.array(np.unique(tile.column("class").to_numpy(), return_index=True)[1]))


def links_of(tile: pa.Table, similarity: float, shingle_words: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """Verified links of a tile with one row per class: a row and the later rows that it is linked with."""
    forest = _Forest(tile.column("prefixes").combine_chunks().flatten().to_numpy().reshape(len(tile), -1))
    hashed, ends = _shingles(tile.column("words").combine_chunks(), shingle_words)
    sets = [np.unique(hashed[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(ids, np.cumsum(sizes)[:-1])
    block = tile.column("block").to_numpy()
    across = tile.column("low")[0].as_py() != tile.column("high")[0].as_py()
    marked = np.zeros(ids.max() + 1, np.int32)
    for row in forest.matched:
        others = forest.later_matches(row)
        close = np.minimum(sizes[others], sizes[row]) >= similarity * np.maximum(sizes[others], sizes[row])
        if across:  # pairs inside a block are verified in the tile of the block with itself
            close &= block[others] != block[row]
        others = others[close]
        if not len(others):
            continue
        marked[sets[row]] = 1
        common = np.add.reduceat(marked[np.concatenate([sets[o] for o in others])], np.cumsum(sizes[others]) - sizes[others])
        marked[sets[row]] = 0
        linked = others[common / (sizes[others] + sizes[row] - common) >= similarity]
        if len(linked):
            yield row, linked


def _verify(similarity: float):
    """Verifies the candidate pairs of one tile; see step 4 above."""

    def verify(tile: pa.Table) -> pa.Table:
        tile = one_per_class(tile)
        classes = tile.column("class").to_numpy()
        links = np.zeros(len(classes), np.int64)
        group = np.arange(len(classes))
        for row, linked in links_of(tile, similarity):
            links[row] += len(linked)
            links[linked] += 1
            joined = np.append(linked, row)
            roots = _roots(group, joined)
            group[roots] = group[joined] = roots.min()
        group = _roots(group, group)
        found = links > 0
        return pa.table({"class": classes[found], "other": classes[group[found]], "links": links[found]})

    return verify


def _word_hashes(texts: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``words``, the hashes of its words, and ``class``, a hash of their sequence."""

    def row(hashes):
        return F.struct(F.xxhash64(hashes).alias("class"), hashes.alias("words"))

    hashed = let(F.transform(words_of("text"), lambda w: F.xxhash64(w)), row)
    return texts.withColumn("row", hashed).drop("text").select("*", "row.class", "row.words").drop("row")


def _tiles(members: DataFrame) -> DataFrame:
    """Divides components into ``blocks`` of bounded size, and packs small components together.

    Packed components share an ``area``; they cannot link, as no tree gives them a common prefix.
    Short texts have fewer shingles than prefixes, so both count.
    """
    sizes = members.groupBy("root").agg(F.sum(F.col("shingles") + F.size("prefixes")).alias("total"))
    small = sizes.filter(F.col("total") <= TILE_SHINGLES).agg(F.sum("total")).first()[0] or 0
    areas = small * PACKED_PART // TILE_SHINGLES + 1
    packed = F.col("total") <= TILE_SHINGLES
    return (
        members.join(sizes, "root")
        .withColumn("packed", packed)
        .withColumn("area", F.when(packed, F.pmod(F.xxhash64("root"), F.lit(areas))).otherwise(F.col("root")))
        .withColumn("blocks", F.when(packed, 1).otherwise(F.ceil(F.col("total") / TILE_SHINGLES)).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
        .select("class", "first_id", "prefixes", "packed", "area", "blocks", "block")
    )


def verify_candidates(
    texts: DataFrame,
    verify: Callable[[pa.Table], pa.Table],
    schema: str,
    similarity: float,
    trees: int = TREES,
    recall: float = TARGET_RECALL,
    shingle_words: int = SHINGLE_WORDS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Steps 1 to 3 for the rows ``id``, ``text`` of ``texts``, then ``verify`` on every tile.

    Returns ``id`` and ``class`` of all rows, the classes, and what ``verify`` returned.  Other columns of
    ``texts`` reach the tiles with one row of each class.
    """
    carried = [c for c in texts.columns if c not in ("id", "text")]
    sketch = _sketch(trees, similarity, prefix_length(similarity, trees, recall), shingle_words)
    sketches = materialize(
        _word_hashes(texts.select("id", "text"))
        .mapInArrow(sketch, "id long, class long, shingles long, prefixes array<long>")
        .withColumn("class", F.when(F.col("shingles") > 0, F.col("class")))
    )
    classes = materialize(
        sketches.filter("class is not null")
        .groupBy("class")
        .agg(F.min("id").alias("first_id"), F.first("shingles").alias("shingles"), F.first("prefixes").alias("prefixes"))
    )
    prefixes = classes.select("class", F.explode(F.transform("prefixes", lambda p, tree: F.xxhash64(tree, p))).alias("key"))
    shared = prefixes.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    blocks = connected_components(prefixes.join(shared, "key").select("class", "low"))
    members = materialize(
        classes.join(blocks.withColumnRenamed("node", "class"), "class").select("class", "first_id", "shingles", "prefixes", "root")
    )
    chosen = _tiles(members).withColumnRenamed("class", "member").hint("shuffle_hash")
    found = materialize(
        _word_hashes(texts.join(chosen, F.col("id").eqNullSafe(F.col("first_id"))))
        .filter("class = member")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other_block"))
        .withColumn("high", F.greatest("block", "other_block"))
        .select("packed", "area", "low", "high", "block", "class", "prefixes", "words", *carried)
        .groupBy("packed", "area", "low", "high")
        .applyInArrow(verify, schema)
    )
    return sketches.select("id", "class"), classes, found


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    trees: int = TREES,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """One row per row of ``docs``: the id, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id of the group of texts that links connect; ``n_links`` is the
    number of different texts that this text is linked with.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows, classes, found = verify_candidates(
        texts, _verify(similarity), "class long, other long, links long", similarity, trees, recall
    )
    links = found.groupBy("class").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select("class", "other")).withColumnRenamed("node", "class")
    smallest = groups.join(classes, "class").groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = (
        classes.select("class", "first_id")
        .join(groups.join(smallest, "root"), "class", "left")
        .join(links, "class", "left")
        .select("class", F.coalesce("group_id", "first_id").alias("class_id"), "n_links")
    )
    return (
        rows.join(named, "class", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group, with all their columns."""
    found = near_duplicates(docs, id_col, text_col, **options)
    gone = unused_name(docs, "gone_id")
    dropped = materialize(found.filter(F.col("class_id") < F.col(id_col)).select(F.col(id_col).alias(gone)).distinct())
    return docs.join(dropped.hint("shuffle_hash"), docs[id_col] == F.col(gone), "left_anti")
