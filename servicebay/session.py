"""Where a job keeps what it writes: stage tables, models and checkpoints.

Locations come from the session so that a cluster can point them at shared storage:

* ``spark.servicebay.stageDir`` – root of stage tables and models; when unset, a
  ``servicebay`` folder under ``spark.sql.warehouse.dir``, which Spark expects all machines
  to share.  It may be a mounted folder, so its scheme does not tell whether they do.
* ``spark.checkpoint.dir`` – used as is for ``DataFrame.checkpoint``; only when the
  session has none is a ``_checkpoints`` folder under the stage root set.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

STAGE_DIR_CONF = "spark.servicebay.stageDir"


def _join(root: str, *parts: str) -> str:
    return posixpath.join(root.rstrip("/"), *parts)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path objects for ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def stage_root(spark: SparkSession) -> str:
    return spark.conf.get(STAGE_DIR_CONF, None) or _join(spark.conf.get("spark.sql.warehouse.dir"), "servicebay")


def dataset_tag(source_dir: str) -> str:
    """A readable, collision-free folder name for the outputs of one input folder."""
    norm = source_dir.rstrip("/")
    digest = hashlib.sha1(os.path.abspath(norm).encode() if "://" not in norm else norm.encode()).hexdigest()
    return f"{posixpath.basename(norm) or 'data'}-{digest[:10]}"


def stage_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of stage table or model ``name`` derived from ``source_dir``."""
    return _join(stage_root(spark), dataset_tag(source_dir), name)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(stage_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet under the checkpoint folder and reads it back.

    Used before an intermediate result is scanned several times (ranks, quantiles,
    model fits) so that each pass reads stored rows instead of recomputing the
    plan; the lineage is cut, so a lost executor costs a re-read, not a
    recomputation.  Unlike ``DataFrame.checkpoint`` this computes the plan once and
    keeps a columnar copy that later scans can prune and filter.  The table is
    deleted when the application ends.
    """
    spark = df.sparkSession
    path = _join(ensure_checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    files, table = file_system(spark, path)
    files.deleteOnExit(table)
    return spark.read.parquet(path)
