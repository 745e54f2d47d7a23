"""Jobs on a cluster whose machines share the warehouse as a mounted folder."""

from __future__ import annotations

import pytest
from servicebay.session import STAGE_DIR_CONF
from servicebay.sources.stage import write_stage_table

SMALL = {"maxIter": 2, "maxDepth": 2}


@pytest.fixture(scope="module")
def cluster(spark):
    """The session as it looks on a cluster without a stage folder of its own; the address is made up."""
    folder, master = spark.conf.get(STAGE_DIR_CONF), spark.sparkContext.master
    spark.conf.unset(STAGE_DIR_CONF)
    spark.sparkContext.master = "spark://head.example:7077"
    yield spark
    spark.sparkContext.master = master
    spark.conf.set(STAGE_DIR_CONF, folder)


def test_a_table_that_stays_on_other_machines_is_an_error(spark, tmp_path, monkeypatch):
    write_stage_table(spark.range(3).filter("id > 5"), str(tmp_path / "empty"))  # no rows are no reason
    lost = spark.range(3)
    monkeypatch.setattr(type(lost.write), "parquet", lambda self, path: (tmp_path / "lost").mkdir())
    with pytest.raises(OSError, match="not shared"):
        write_stage_table(lost, str(tmp_path / "lost"))
