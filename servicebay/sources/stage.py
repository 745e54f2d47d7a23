"""Stage tables: typed Parquet between pipeline stages.

A stage is written whole, replacing any earlier version, and read back with its
declared schema so later stages start from typed data.  An optional stage that was
never written reads as an empty table of the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..session import STAGE_DIR_CONF, file_system


def write_stage_table(df: DataFrame, path: str) -> str:
    """Overwrites the stage table at ``path`` (Parquet keeps types, NTZ and micros).

    Even an empty table has a file.  When there is none, the executors wrote to disks of their own.
    """
    df.write.mode("overwrite").parquet(path)
    files, table = file_system(df.sparkSession, path)
    if not any(f.getPath().getName().startswith("part-") for f in files.listStatus(table)):
        raise OSError(f"{path} is not shared by the machines of the cluster: set {STAGE_DIR_CONF} to a folder that is")
    return path


def stage_table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))


def read_stage_table(
    spark: SparkSession, path: str, schema: T.StructType, optional: bool = False
) -> DataFrame:
    """Reads a stage table with ``schema``; an absent optional table is empty."""
    if optional and not stage_table_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        if optional:
            return spark.createDataFrame([], schema)
        raise


def write_csv_export(df: DataFrame, path: str) -> str:
    """Writes a headed CSV copy for people who open stage tables in a spreadsheet."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path
