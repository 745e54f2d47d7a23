"""The corpus operators on the tables of a data folder: ``(spark, data_dir) -> DataFrame``.

Each query runs its operator over the whole table and reports, per document, numbers and digests by
which two runs, or two systems, can be compared without moving texts.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.exports import current_versions, with_precedence
from ..plans.inputs import export_files, visit_exports
from ..session import ensure_checkpoint_dir, materialize
from . import (
    backoff_lm,
    byte_bpe,
    exact_dedup,
    language_id,
    near_duplicates,
    note_copies,
    quality_classifier,
    quality_votes,
    repeated_passages,
    source_divergence,
    source_mix,
    token_alignment,
    token_store,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """A document's fold by the CRC-32 of its id as text; a missing id counts as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def token_store_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of all texts to a token store and describes every document as read from it.

    ``ids_crc32`` covers the document's ids, its end id included, as little-endian 32-bit numbers.
    """
    with open(tokenizer_file("word_bpe_49k.json", tokenizer_dir), "rb") as file:
        definition = file.read()
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid4().hex}"
    token_store.write_tokens(_documents(spark, data_dir), path, definition, end_id=2)
    return token_store.document_checksums(spark, path)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every text: number of ids, and digests of the ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return byte_bpe.encode_documents(docs, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(ranks, "token_ids"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals, posterior probability of quality and verdict per document."""
    signals = materialize(
        _documents(spark, data_dir).select("doc_id", quality_votes.quality_signals("text").alias("signals"))
    )
    probability, kept = quality_votes.judge("signals", quality_votes.fit_votes(signals, "signals"))
    return signals.select(
        "doc_id",
        *[F.col("signals")[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality_votes.base_failed("signals").alias("base_failed"),
        kept.alias("kept"),
        probability.alias("quality_probability"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row that stays for every document, and how many rows share its text."""
    return exact_dedup.mark_exact_duplicates(_documents(spark, data_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to their target weights."""
    return source_mix.mix_report(_documents(spark, data_dir))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every text under a model of six folds in seven, beside a unigram baseline."""
    held_out = _fold(7) == 2
    scored = backoff_lm.score_texts(_documents(spark, data_dir), ~held_out)
    return scored.select(
        "doc_id",
        (~F.col("learn")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learned from the labels of four folds in five."""
    docs = _documents(spark, data_dir).withColumn("held_out", _fold(5) == 0)
    model = language_id.learn_languages(docs.filter("not held_out"))
    predicted = docs.select("doc_id", "held_out", language_id.predict_language(docs, model).alias("predicted"))
    return predicted.select(
        "doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), F.col("predicted.score").alias("score")
    )


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies and number of similar texts for every document."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir))


def note_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which mechanics' notes are copied from visit to visit, in the current visits and on the tablets."""
    files = export_files(spark, data_dir)
    lines = visit_exports(spark, data_dir).select("file_id", "line_no", "Job_Card_No", "Mechanic_Notes")
    visits = current_versions(with_precedence(lines, files)).join(files.select("file_id", "workshop_code"), "file_id")
    columns = ["Job_Card_No", "workshop_code", "Mechanic_Notes"]
    typed = spark.read.parquet(f"{data_dir}/tablet_notes.parquet").select(*columns)
    return note_copies.copied_notes(visits.select(*columns).unionByName(typed))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of what remains."""
    found = repeated_passages.remove_repeated_passages(_documents(spark, data_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a text is good, learned from the labels of two folds in three."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    weights = quality_classifier.learn_quality(docs, labels.filter(_fold(3) != 1), "quality")
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality_classifier.quality_score(docs, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's typical words."""
    return source_divergence.source_divergence(_documents(spark, data_dir))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary cover every text."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    with open(tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as file:
        model = file.read()
    return token_alignment.alignment_figures(_documents(spark, data_dir), ranks, model)
