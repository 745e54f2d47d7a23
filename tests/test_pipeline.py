"""The restartable pipeline and the incremental loader on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from servicebay.plans.cleaning_sql import CLEANED_VISITS_SQL
from servicebay.plans.incremental import completed_batches, incremental_clean_load
from servicebay.plans.oracle import compare_rows, duckdb_rows

FAST = dict(maxIter=3, stepSize=0.3, maxDepth=3, seed=42, minInstancesPerNode=20, maxBins=32)


def test_incremental_load_survives_stops(spark, small_dir, tmp_path):
    root = str(tmp_path / "incremental")
    files = spark.read.parquet(f"{small_dir}/visit_records.parquet").select("file_id").distinct().count()
    per_batch = max(1, files // 3)
    incremental_clean_load(spark, small_dir, files_per_batch=per_batch, max_batches=1, state_dir=root)
    assert completed_batches(spark, root) == 1
    final = incremental_clean_load(spark, small_dir, files_per_batch=per_batch, state_dir=root)
    assert completed_batches(spark, root) == -(-files // per_batch)
    loaded = spark.read.parquet(f"{root}/loaded").groupBy("file_id").count()
    assert loaded.where(F.col("count") > 1).count() == 0 and loaded.count() == files
    _, expected = duckdb_rows(CLEANED_VISITS_SQL, small_dir)
    assert compare_rows(final.collect(), expected) == []
