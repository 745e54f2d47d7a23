"""The corpus pipeline on odd documents, on none, and on documents with columns of its own names."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from servicebay.llm import byte_bpe


def _run(spark, docs, folder) -> list:
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_keeps_clean_texts_once_and_encodes_them(spark, documents, odd_documents, tmp_path):
    clashing = documents.withColumns({"token_ids": F.lit("old"), "n_tokens": F.lit(-1), "n_chars": F.length("text")})
    found = _run(spark, clashing, tmp_path)
    assert sorted(found.columns) == sorted(set(clashing.columns) - {"text"})
    rows = found.collect()
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = byte_bpe._encoding(ranks, byte_bpe.SPLIT_PATTERN)
    texts = {r[0]: r[1] or "" for r in odd_documents}
    for row in rows:
        assert library.decode(row["token_ids"]) == texts[row["doc_id"]] and row["n_tokens"] == len(row["token_ids"])
    kept = [texts[i] for i in {r["doc_id"] for r in rows}]
    assert kept and len(kept) == len(set(kept))


def test_pipeline_without_documents(spark, no_documents, tmp_path):
    assert _run(spark, no_documents, tmp_path).count() == 0
