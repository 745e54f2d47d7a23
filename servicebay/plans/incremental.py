"""Batch-by-batch cleaning of newly received uploads that survives stops and restarts.

State lives in the stage folder of the input data:

* ``kept/batch=<n>`` – parsed, key-filtered (not yet imputed) lines of batch n;
* ``loaded/batch=<n>`` – the uploads of batch n with the number of their lines, written
  only after the lines, so a batch counts as loaded exactly when this marker exists;
* ``cleaned/<0 or 1>`` – the imputed cleaned-visits table after the last batch and the one
  before, in turn; ``current`` names the number of batches the newest holds.

Uploads are taken in arrival order (ties by file id).  An upload is pending when it was
never loaded or when more of its lines have landed since; it is then loaded whole, and the
lines of its latest batch replace the earlier ones.  A batch cut short by a stop is written
again on restart, so no line counts twice and none is skipped.  Medians are recomputed
over all kept lines after each batch, so the cleaned table always equals a full clean of
what has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_visits, collect_medians, impute_with, numeric_medians
from ..schema import CLEAN_VISIT_SCHEMA
from ..operators.ordering import prefix_sums
from ..session import materialize, stage_path
from ..sources.stage import read_stage_table, stage_table_exists, write_stage_table
from .inputs import visit_exports


def _batch_dir(root: str, kind: str, n: int) -> str:
    return f"{root}/{kind}/batch={n:06d}"


def completed_batches(spark: SparkSession, root: str) -> int:
    n = 0
    while stage_table_exists(spark, _batch_dir(root, "loaded", n)):
        n += 1
    return n


def loaded_uploads(spark: SparkSession, root: str, batches: int) -> DataFrame:
    """``file_id``, its latest ``batch`` and the ``loaded_lines`` of that batch."""
    loaded = spark.read.parquet(f"{root}/loaded").where(F.col("batch") < batches)
    return loaded.groupBy("file_id").agg(F.max("batch").alias("batch"), F.max_by("lines", "batch").alias("loaded_lines"))


def load_next_batch(spark: SparkSession, data_dir: str, root: str, files_per_batch: int) -> bool:
    """Loads the next batch of uploads; False when every landed line is loaded.

    The batch is chosen by exact distributed positions in arrival order, written
    as the batch's pending file list, and only after its lines are stored is the
    list copied to the ``loaded`` marker.  No file list passes through the driver.
    """
    n = completed_batches(spark, root)
    lines = visit_exports(spark, data_dir)
    # One row per upload: the first arrival of its lines, and how many have landed.
    files = lines.groupBy("file_id").agg(F.min("received_at").alias("arrived"), F.count(F.lit(1)).alias("lines"))
    if n > 0:
        files = files.join(loaded_uploads(spark, root, n), "file_id", "left").where(
            ~F.col("lines").eqNullSafe(F.col("loaded_lines"))
        )
    positioned = prefix_sums(materialize(files), [("arrived", True), ("file_id", True)], out="_pos")
    pending = _batch_dir(root, "pending", n)
    write_stage_table(positioned.where(F.col("_pos") < files_per_batch).select("file_id", "lines"), pending)
    chosen = spark.read.parquet(pending)
    if chosen.isEmpty():
        return False
    write_stage_table(clean_visits(lines.join(chosen, "file_id", "left_semi")), _batch_dir(root, "kept", n))
    write_stage_table(chosen, _batch_dir(root, "loaded", n))
    return True


def _cleaned_batches(spark: SparkSession, root: str) -> int:
    """How many batches the newest finished cleaned table holds."""
    current = f"{root}/current"
    return spark.read.parquet(current).first()["batches"] if stage_table_exists(spark, current) else 0


def refresh_cleaned(spark: SparkSession, root: str) -> None:
    """Recomputes medians over all loaded lines and writes the cleaned table."""
    n = completed_batches(spark, root)
    latest = loaded_uploads(spark, root, n).select("file_id", "batch")
    kept = spark.read.parquet(f"{root}/kept").join(latest, ["file_id", "batch"]).select(*CLEAN_VISIT_SCHEMA.names)
    medians = collect_medians(numeric_medians(kept))
    write_stage_table(impute_with(kept, medians), f"{root}/cleaned/{n % 2}")
    write_stage_table(spark.range(1).select(F.lit(n).alias("batches")), f"{root}/current")


def incremental_clean_load(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int = 500,
    max_batches: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Loads pending uploads batch by batch (at most ``max_batches`` this run) and
    returns the cleaned table as it stands after the last loaded batch.

    ``state_dir`` holds the loader's state (default: the data folder's stage folder).
    """
    root = state_dir or stage_path(spark, data_dir, "incremental")
    done = 0
    while max_batches is None or done < max_batches:
        if not load_next_batch(spark, data_dir, root, files_per_batch):
            break
        refresh_cleaned(spark, root)
        done += 1
    n = completed_batches(spark, root)
    if n == 0:
        return spark.createDataFrame([], CLEAN_VISIT_SCHEMA)
    if _cleaned_batches(spark, root) != n:
        refresh_cleaned(spark, root)
    return read_stage_table(spark, f"{root}/cleaned/{n % 2}", CLEAN_VISIT_SCHEMA)


def incremental_clean_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans every pending upload in batches of a quarter of the uploads."""
    uploads = visit_exports(spark, data_dir).select("file_id").distinct().count()
    return incremental_clean_load(spark, data_dir, files_per_batch=max(1, -(-uploads // 4)))
