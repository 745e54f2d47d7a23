"""Token ids in files that give any token without decoding the ones around it.

Ids are stored as directly addressable codes (Brisaboa et al.).  Level 0 holds the lowest byte of
every id, and a bitmap marks the ids that go on; level 1 holds the next byte of those, and so on.
A rank directory counts the marks before every 512th id, so the place of an id in the next level is
one look-up and one count of bits.  Small ids, which are the frequent ones, take one byte.

A store is a folder with two Parquet tables, readable from any file system Spark knows:

* ``segments``: one row per run of documents, in ascending id order by ``part`` and ``segment``, with
  their ids, their token counts and the code's ``levels``, ``marks`` and ``ranks``;
* ``directory``: the number of tokens before each segment.

Each task writes its own segments and each reader needs only the segments it asks for.

Defined cases: a null or empty text has only the end id; null ids come first; rows that repeat an id
are all written, next to each other; an empty table gives an empty store; other columns are ignored.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .texts import WORD, text_or_empty

SEGMENT_TOKENS = 1 << 18
RANK_BITS = 512
#: Words whose ids a worker process remembers before it starts afresh.
_REMEMBERED = 800_000
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_SEGMENT = (
    "part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<binary>, marks array<binary>, ranks array<binary>"
)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, continuation bitmaps and rank directories of a run of ids."""
    levels, marks, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        levels.append((rest & 0xFF).astype(np.uint8).tobytes())
        marks.append(np.packbits(more, bitorder="little").tobytes())
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) if len(more) else more
        ranks.append((np.cumsum(blocks) - blocks).astype("<u4").tobytes())
        rest = rest[more] >> 8
    return levels, marks, ranks


def unpack(levels: list[bytes], marks: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.empty(0, np.uint32)
    for level, mark in zip(reversed(levels), reversed(marks)):
        own = np.frombuffer(level, np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(mark, np.uint8), count=len(own), bitorder="little").astype(bool)
        own[more] |= ids << 8
        ids = own
    return ids


def token_at(levels: list[bytes], marks: list[bytes], ranks: list[bytes], place: int) -> int:
    """One id of a segment, by its place; reads a byte and at most 64 bytes of bitmap per level."""
    token = 0
    for depth, (level, mark, rank) in enumerate(zip(levels, marks, ranks)):
        token |= level[place] << (8 * depth)
        if not mark[place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BITS
        before = np.frombuffer(mark[block * RANK_BITS // 8 : place >> 3], np.uint8)
        partial = mark[place >> 3] & ((1 << (place & 7)) - 1)
        start = int.from_bytes(rank[4 * block : 4 * block + 4], "little")
        place = start + int(_BITS[before].sum()) + int(_BITS[partial])
    return token


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes):
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True  # in a document, the strings of special tokens are text
    return tokenizer


def _is_latin(text: str) -> bool:
    """Whether all characters are in Latin-1, where folding case is the same everywhere."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordEncoder:
    """Encodes texts word by word, for tokenizers that drop white space and never join across it.

    Ids of words are remembered.  Most new words are a known word with another case or other marks after
    it.  If the tokenizer folds case and splits such marks off, which a few probes show, texts in Latin-1
    are folded whole and only the letters are encoded, by the library's model; all other words go through
    the whole tokenizer.
    """

    _LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    _MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
    _PROBES = ["The", "the.", "Übergröße,", "ÉLÉMENTS", "ñandú", "a", "Q.!", "zzxqjk$$$,"]

    def __init__(self, definition: bytes):
        self._tokenizer = _tokenizer(definition)
        self._known: dict[str, bytes] = {}
        self._after: dict[str, bytes] = {}
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {c: spell(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self._splits = True
        self._learn(set(self._PROBES))
        self._splits = [self._known[w] for w in self._PROBES] == self._whole(self._PROBES)
        self._known.clear()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self._splits:
            texts = [t.lower() if _is_latin(t) else t for t in texts]
        # str.split also takes the four ASCII separators for white space, which tokenizers keep.
        words = [re.findall(WORD, t) if re.search("[\x1c-\x1f]", t) else t.split() for t in texts]
        for memory in (self._known, self._after):
            if len(memory) > _REMEMBERED:
                memory.clear()
        self._learn(set().union(*words).difference(self._known))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, row)), "<u4") for row in words]

    def _learn(self, words: set[str]) -> None:
        known, after, tokenize = self._known, self._after, self._tokenizer.model.tokenize
        others = []
        for word in words:
            letters = word.rstrip(self._MARKS)
            plain = letters.isalpha() if letters.isascii() else self._LETTERS.fullmatch(letters)
            if not (plain and self._splits):
                others.append(word)
                continue
            folded = letters.lower()
            ids = known.get(folded)
            if ids is None:
                spelled = folded if folded.isascii() else folded.translate(self._spelling)
                ids = known[folded] = array("I", [t.id for t in tokenize(spelled)]).tobytes()
            if len(letters) < len(word):
                marks = word[len(letters) :]
                if marks not in after:
                    after[marks] = self._whole([marks])[0]
                ids += after[marks]
            known[word] = ids
        known.update(zip(others, self._whole(others)))

    def _whole(self, words: list[str], together: int = 256) -> list[bytes]:
        groups = [words[i : i + together] for i in range(0, len(words), together)]
        encoded = []
        for group, found in zip(
            groups, self._tokenizer.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)
        ):
            ids = np.array(found.ids, "<u4")
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(group) + 1))
            encoded += [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]
        return encoded


@lru_cache(maxsize=2)
def _encoder(definition: bytes) -> WordEncoder:
    """One memory of words for all tasks of a worker process."""
    return WordEncoder(definition)


def _write_segments(definition: bytes, end_id: int):
    def row(part: int, segment: int, docs: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        counts = [len(i) for i in ids]
        values = (part, segment, sum(counts), docs, counts, *pack(np.concatenate(ids)))
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())] + 3 * [pa.list_(pa.binary())]
        names = [field.split()[0] for field in _SEGMENT.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        part, segment, size = TaskContext.get().partitionId(), 0, 0
        docs: list = []
        ids: list[np.ndarray] = []
        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = batch.slice(start, 64)
                docs += rows.column(0).to_pylist()
                new = [np.append(i, np.uint32(end_id)) for i in encoder.encode(rows.column(1).to_pylist())]
                ids += new
                size += sum(map(len, new))
                if size >= SEGMENT_TOKENS:
                    yield row(part, segment, docs, ids)
                    docs, ids, size, segment = [], [], 0, segment + 1
        if docs:
            yield row(part, segment, docs, ids)

    return write


def write_tokens(
    docs: DataFrame, path: str, definition: bytes, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes a new store at ``path``.

    ``definition`` is the content of a tokenizer file, so executors need no copy of it.
    """
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(_write_segments(definition, end_id), _SEGMENT).write.parquet(f"{path}/segments")
    sizes = docs.sparkSession.read.parquet(f"{path}/segments").select("part", "segment", "n_tokens")
    # One row per writing task goes through a single window, then each part adds up its own segments.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before_part = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    sizes.withColumn("inside", inside).join(before_part, "part").select(
        "part", "segment", "n_tokens", (F.col("before") + F.col("inside")).alias("start")
    ).write.parquet(f"{path}/directory")


def _documents_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a segment, and where its documents begin and end in them."""
    return unpack(row["levels"], row["marks"]), np.cumsum([0, *row["doc_tokens"]])


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            ids, ends = _documents_of(row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + ends[:-1], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32))),
                ],
                ["doc_id", "start", "token_ids"],
            )


def _check_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            ids, ends = _documents_of(row)
            sums = [crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]
            columns = [row["doc_ids"], row["start"] + ends[:-1], np.diff(ends), sums]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )


def _segments(spark: SparkSession, path: str) -> DataFrame:
    directory = spark.read.parquet(f"{path}/directory").drop("n_tokens")
    segments = spark.read.parquet(f"{path}/segments").select("part", "segment", "doc_ids", "doc_tokens", "levels", "marks")
    return segments.join(directory, ["part", "segment"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``token_ids`` of every document."""
    return _segments(spark, path).mapInArrow(_read_documents, "doc_id long, start long, token_ids array<int>")


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit numbers."""
    return _segments(spark, path).mapInArrow(_check_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_tokens(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """``place`` and ``token_id`` for each place in the store that ``places`` (``place``) asks for.

    Places outside the store have no row.  Only segments that are asked for are opened.
    """

    @F.arrow_udf("array<int>")
    def look_up(levels: pa.Array, marks: pa.Array, ranks: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (levels, marks, ranks, wanted)))
        return pa.array([[token_at(a, b, c, p) for p in places] for a, b, c, places in rows], pa.list_(pa.int32()))

    # Segments and places meet in cells of fixed width, so that a range test needs no cross join.
    cell = F.lit(SEGMENT_TOKENS)
    ends = F.floor((F.col("start") + F.col("n_tokens") - 1) / cell)
    directory = spark.read.parquet(f"{path}/directory").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("start") / cell), ends))
    )
    wanted = (
        places.select("place", F.floor(F.col("place") / cell).alias("cell"))
        .join(directory, "cell")
        .filter("place >= start and place < start + n_tokens")
        .groupBy("part", "segment", "start")
        .agg(F.collect_set((F.col("place") - F.col("start")).cast("int")).alias("wanted"))
    )
    found = spark.read.parquet(f"{path}/segments").join(wanted, ["part", "segment"])
    pairs = F.arrays_zip("wanted", look_up("levels", "marks", "ranks", "wanted").alias("token_id"))
    return found.select("start", F.explode(pairs).alias("hit")).select(
        (F.col("start") + F.col("hit")["wanted"]).alias("place"), F.col("hit")["token_id"].alias("token_id")
    )
