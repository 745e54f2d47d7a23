"""How the tokens of two tokenizers cover the same text.

A token's end is a byte offset in the text.  Offsets where tokens of both tokenizers end cut the text into
groups, and two tokens are linked where their bytes overlap.

1. The shorter of the two lists of ends drives a galloping search in the longer one: from a place known to
   lie before it, each end tries steps of 1, 2, 4, ... until it is passed, then halves the last step.
   Ends found in both lists are the borders of groups.  The places, as differences of ranks, also tell which
   token of the other list covers the bytes before any end, so every end makes one link.
2. Neither tokenizer joins tokens across a space that follows other characters, so texts are aligned in
   stretches from one such space to the next.  A worker process remembers stretches it has seen.
3. Chunks of documents list their linked pairs of ids.  Buckets, each with all pairs of its first ids, add up in
   how many documents a pair is linked and mark the most frequent ones, and every chunk gets that back for
   its own pairs (see ``shards``).

Defined cases: a text that is missing or empty has no tokens, as has one that a tokenizer does not spell back
byte for byte; repeated rows count each time; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .byte_bpe import SPLIT_PATTERN
from .shards import COUNTS, TOTALS, by_size, count_rows, expand, expand_keys, own_totals, squeeze
from .texts import text_or_empty

CHUNK_BYTES = 1 << 23
#: Characters given to a tokenizer at once.
_TOGETHER = 50_000
#: Stretches that a worker process remembers before it starts afresh.
_REMEMBERED = 400_000
#: Pairs that a bucket adds up.
BUCKET_PAIRS = 1_000_000
_SPREAD = np.uint64(0x9E3779B1)
_LOW = np.uint64(0xFFFFFFFF)


def gallop(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each wanted value, how many of the ascending ``ends`` are smaller.

    ``start`` is a place for each value with only smaller ends before it.
    """
    low, high = start.copy(), start.copy()
    step, going = 1, np.arange(len(wanted))
    while len(going):
        going = going[high[going] < len(ends)]
        going = going[ends[high[going]] < wanted[going]]
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, len(ends))
        step *= 2
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        smaller = ends[middle] < wanted[going]
        low[going[smaller]] = middle[smaller] + 1
        high[going[~smaller]] = middle[~smaller]
        going = going[low[going] < high[going]]
    return low


def match_ends(one: np.ndarray, other: np.ndarray, stride: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """For every end in each list, the place in the other list of the token that covers the byte before it."""
    if len(one) > len(other):
        return match_ends(other, one, stride)[::-1]
    pivots = gallop(other, one[::stride], np.zeros(-(-len(one) // stride), np.int64))
    places = gallop(other, one, np.repeat(pivots, stride)[: len(one)])
    common = places[other[places] == one] if len(one) else places
    back = np.cumsum(np.bincount(places, minlength=len(other)))
    back[common] -= 1
    return places, back


class Aligner:
    """Aligns stretches of text between a byte-level BPE and a piece tokenizer, and remembers them."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        spelled = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._a_sizes = np.zeros(max(table.values()) + 1, np.int64)
        self._a_sizes[list(table.values())] = [len(token) for token in table]
        self._b_bytes = spelled
        self._b_sizes = np.array([len(s) for s in spelled])
        #: An id with what follows it: another of its group and tokenizer, the other tokenizer's, a group, nothing.
        self._written = [f"{i}{mark}".encode() for i in range(max(len(self._a_sizes), len(spelled))) for mark in (",", "|", ";", "")]
        apart = all("▁" not in p.lstrip("▁") for p in pieces)
        self._border = re.compile(r"(?<=\S)(?= )" if apart else "(?!)")
        self.forget()

    def forget(self) -> None:
        self._known: dict[str, int] = {}
        self.groups: list[bytes] = []
        self._figures, self._keys = [np.zeros((0, 5), np.int64)], [np.empty(0, np.uint64)]

    def stretches(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the stretches of all texts end to end, and how many each text has."""
        if len(self._known) > _REMEMBERED:
            self.forget()
        rows = [self._border.split(" " + t) if t else [] for t in texts]
        known = self._known
        new = list({s for row in rows for s in row if s not in known})
        for s in new:
            known[s] = len(known)
        self._align(new)
        counts = np.array([len(row) for row in rows], np.int64)
        return np.fromiter((known[s] for row in rows for s in row), np.int64, counts.sum()), counts

    def figures(self) -> tuple[np.ndarray, np.ndarray]:
        """Per stretch: its tokens of each kind, groups, links, and whether it is spelled back; then all links' keys."""
        self._figures, self._keys = [np.concatenate(self._figures)], [np.concatenate(self._keys)]
        return self._figures[0], self._keys[0]

    def _align(self, new: list[str]) -> None:
        """Adds the figures, links and written groups of new stretches, in their order."""
        if not new:
            return
        # A stretch that ends in white space could join with the next one, so it closes its run.
        runs, run, size = [], [], 0
        for s in new:
            run.append(s)
            size += len(s)
            if size > _TOGETHER or s[-1].isspace():
                runs.append("".join(run))
                run, size = [], 0
        runs += ["".join(run)] if run else []
        space = self._b.piece_to_id("▁")
        a = np.concatenate([np.array(self._a.encode_ordinary(r), np.int64) for r in runs])
        b = np.concatenate([np.array(ids or [space], np.int64) for ids in self._b.encode([r[1:] for r in runs], num_threads=1)])
        text = "".join(runs).encode()
        borders = np.cumsum([len(s.encode()) for s in new])
        if b"".join(map(self._b_bytes.__getitem__, b.tolist())) != text:
            if len(new) > 1:  # find the stretches that are not spelled back
                for half in (new[: len(new) // 2], new[len(new) // 2 :]):
                    self._align(half)
                return
            self.groups.append(b"")
            self._figures.append(np.zeros((1, 5), np.int64))
            return
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        b_of_a, a_of_b = match_ends(a_ends, b_ends)
        common = np.flatnonzero(b_ends[b_of_a] == a_ends)
        single = np.ones(len(a), bool)
        single[common] = False
        linked_a, linked_b = np.concatenate([a[a_of_b], a[single]]), np.concatenate([b, b[b_of_a[single]]])
        of_link = np.searchsorted(borders, np.concatenate([b_ends, a_ends[single]]))
        order = np.argsort(of_link, kind="stable")
        self._keys.append(pair_keys(linked_a[order], linked_b[order]))
        per = lambda ends: np.bincount(np.searchsorted(borders, ends), minlength=len(new))
        links = np.bincount(of_link, minlength=len(new))
        self._figures.append(np.stack([per(a_ends), per(b_ends), per(a_ends[common]), links, np.ones(len(new), np.int64)], 1))
        self._write(a, b, common, b_of_a[common], np.isin(a_ends[common], borders))

    def _write(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, closes: np.ndarray) -> None:
        """Groups as ``a1,a2|b1;a3|b2,b3``, by stretch."""
        a_marks, b_marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_marks[a_last] = 1
        b_marks[b_last] = np.where(closes, 3, 2)
        written = np.empty(len(a) + len(b), np.int64)
        before = np.concatenate([[0], b_last + 1])[np.searchsorted(a_last, np.arange(len(a)))]
        written[np.arange(len(a)) + before] = 4 * a + a_marks
        written[np.arange(len(b)) + a_last[np.searchsorted(b_last, np.arange(len(b)))] + 1] = 4 * b + b_marks
        parts, begin = list(map(self._written.__getitem__, written.tolist())), 0
        for end in (a_last + b_last + 2)[closes].tolist():
            self.groups.append(b"".join(parts[begin:end]))
            begin = end


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number per pair of ids, with the first id, spread over the whole range, in the high half."""
    return ((a.astype(np.uint64) * _SPREAD & _LOW) << np.uint64(32)) | b.astype(np.uint64)


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def _whole(aligner: Aligner, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Like :meth:`Aligner.stretches`, without the texts that are not spelled back."""
    numbers, counts = aligner.stretches(texts)
    lost = aligner.figures()[0][numbers, 4] == 0
    of_text = np.repeat(np.arange(len(texts)), counts)
    dropped = np.isin(of_text, of_text[lost])
    return numbers[~dropped], np.bincount(of_text[~dropped], minlength=len(texts))


def written_groups(ranks: bytes, model: bytes, text: str | Column) -> Column:
    """A text's groups as ``a1,a2|b1;a3|b2,b3``: ids of the first and of the second tokenizer, in order."""

    @F.arrow_udf("string")
    def write(texts: pa.Array) -> pa.Array:
        aligner = _aligner(ranks, model)
        numbers, counts = _whole(aligner, texts.to_pylist())
        rows = np.split(numbers, np.cumsum(counts)[:-1])
        return pa.array([b";".join(map(aligner.groups.__getitem__, row.tolist())).decode() for row in rows], pa.string())

    return write(text_or_empty(text))


_FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def _list_pairs(ranks: bytes, model: bytes):
    """Aligns chunks of documents: figures and digest per document, and its distinct pairs with their links."""

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, model)
        for batch in batches:
            for rows in by_size(batch, "text", CHUNK_BYTES):
                numbers, counts = _whole(aligner, rows.column("text").to_pylist())
                figures, keys = aligner.figures()
                of_row = np.repeat(np.arange(len(rows)), counts)
                sums = [np.bincount(of_row, figures[numbers, i], len(rows)).astype(np.int64) for i in range(4)]
                links = figures[numbers, 3]
                first = (np.cumsum(figures[:, 3]) - figures[:, 3])[numbers]
                at = np.repeat(first - (np.cumsum(links) - links), links) + np.arange(links.sum())
                pairs, pair = np.unique(keys[at], return_inverse=True)
                places, times = np.unique(np.repeat(of_row, links) * max(len(pairs), 1) + pair, return_counts=True)
                row, place = np.divmod(places, max(len(pairs), 1))
                written = np.split(numbers, np.cumsum(counts)[:-1])
                digests = [
                    sha256(b";".join(map(aligner.groups.__getitem__, own.tolist()))).hexdigest() if len(own) else ""
                    for own in written
                ]
                lists = [rows.column("id"), *map(pa.array, sums), pa.array(digests, pa.string())]
                packed = [
                    squeeze(np.diff(pairs, prepend=np.uint64(0))),
                    squeeze(np.bincount(place, minlength=len(pairs))),
                    squeeze(np.bincount(row, minlength=len(rows))),
                    squeeze(place),
                    squeeze(times),
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([uuid4().int >> 65], pa.int64()),
                        pa.array([len(pairs)], pa.int64()),
                        *[pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), v) for v in lists],
                        *[pa.array([p], pa.binary()) for p in packed],
                    ],
                    ["shard", "size", "id", *_FIGURES, "digest", "pairs", "docs", "sizes", "place", "times"],
                )

    return list_pairs


def _send_pairs(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, pairs, docs in zip(*(batch.column(c).to_pylist() for c in ("shard", "pairs", "docs"))):
                yield from count_rows(shard, expand_keys(pairs), expand(docs), buckets, together=32).to_batches()

    return send


def _rate_pairs(bucket: pa.Table) -> pa.Table:
    """Twice the documents in which each listed pair is linked, plus one if no pair of its first id has more."""
    keys = [expand_keys(k.as_py()) for k in bucket.column("keys")]
    counts = np.concatenate([expand(c.as_py()) for c in bucket.column("counts")]).astype(np.int64)
    pairs, place = np.unique(np.concatenate(keys), return_inverse=True)
    order = np.argsort(place, kind="stable")
    totals = np.add.reduceat(counts[order], np.searchsorted(place[order], np.arange(len(pairs))))
    firsts, begin = np.unique(pairs >> np.uint64(32), return_index=True)
    most = np.repeat(np.maximum.reduceat(totals, begin), np.diff(np.append(begin, len(pairs))))
    rated = (2 * totals + (totals == most))[place]
    parts = np.split(rated, np.cumsum([len(k) for k in keys])[:-1])
    return bucket.select(["shard", "bucket"]).append_column("counts", pa.array([squeeze(p) for p in parts], pa.binary()))


def _finish(chunk: pa.Table, slices: pa.Table) -> pa.Table:
    """Adds to a chunk's documents what the whole corpus says about their pairs."""
    row = {name: chunk.column(name)[0] for name in chunk.column_names}
    rated = own_totals(slices)
    place, times = expand(row["place"].as_py()).astype(np.int64), expand(row["times"].as_py()).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(expand(row["sizes"].as_py()).astype(np.int64))])
    total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
    lists = {name: row[name].values for name in ("id", *_FIGURES, "digest")}
    return pa.table(
        lists | {"n_best": total(times * (rated[place] & 1)), "count_sum": total(times * (rated[place] >> 1))}
    )


def alignment_figures(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: tokens of each tokenizer, groups, links, and how its links stand in the whole corpus.

    ``ranks`` and ``model`` are the contents of a byte-level rank file and of a piece model.  ``n_best`` counts the
    links whose pair is the most frequent one of its first id, ``count_sum`` adds up the documents of every
    link's pair, and ``groups_sha256`` is the digest of what :func:`written_groups` gives.
    """
    id_type = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    figures = ", ".join(f"{name} array<long>" for name in _FIGURES)
    chunks = materialize(
        rows.mapInArrow(
            _list_pairs(ranks, model),
            f"shard long, size long, id array<{id_type}>, {figures}, digest array<string>, "
            "pairs binary, docs binary, sizes binary, place binary, times binary",
        )
    )
    buckets = (chunks.agg(F.sum("size")).first()[0] or 0) // BUCKET_PAIRS + 1
    rated = (
        chunks.select("shard", "pairs", "docs")
        .mapInArrow(_send_pairs(buckets), COUNTS)
        .groupBy("bucket")
        .applyInArrow(_rate_pairs, TOTALS)
    )
    found = (
        chunks.drop("size", "pairs", "docs")
        .groupBy("shard")
        .cogroup(rated.groupBy("shard"))
        .applyInArrow(_finish, f"id {id_type}, {', '.join(f'{n} long' for n in _FIGURES)}, digest string, n_best long, count_sum long")
    )
    return found.select(F.col("id").alias(id_col), *_FIGURES, "n_best", "count_sum", F.col("digest").alias("groups_sha256"))
