"""From raw documents to token ids: five stages, each over all that the one before it kept.

Quality votes, exact duplicates, near duplicates, the mix of sources, and byte-level BPE.  A stage
takes ``(spark, docs, data_dir)`` and returns a DataFrame, which :func:`run` writes as Parquet and
reads again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm import byte_bpe, exact_dedup, near_duplicates, quality_votes, source_mix
from servicebay.llm.queries import tokenizer_file
from servicebay.session import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality votes accept."""
    return quality_votes.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources; a document that it takes twice is there twice."""
    return source_mix.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document of the mix with ``token_ids`` and ``n_tokens`` in place of its text.

    Columns of these two names that the documents bring along are replaced; all others stay.
    """
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(docs, ranks)
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality votes", keep_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_to_weights),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
