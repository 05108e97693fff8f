"""One task's share of the sheet cells stays small as workbooks grow (cells made up)."""

import pytest
from pyspark.sql import functions as F

from labcat.operators.training import training_session_list
from labcat.sources import sheets as S


@pytest.fixture
def cells(spark, tmp_path):
    """Two subjects' sheets with a header row, 300 sessions and a column that no session needs."""
    names = F.array(*[F.lit(c) for c in ("start_datetime", "rig_name", "comment")])
    texts = F.array(F.lit("2024-03-05 10:00:00"), F.lit("B1"), F.lit("made up"))
    made = (spark.range(1, 302).crossJoin(spark.range(3).withColumnRenamed("id", "c")).crossJoin(spark.range(700001, 700003).withColumnRenamed("id", "s"))
            .select(F.lit("sheets/training/a.xlsx").alias("file"), F.col("s").cast("string").alias("sheet"),
                    F.col("id").cast("int").alias("row_pos"), (F.col("c") + 1).cast("int").alias("col_pos"),
                    F.when(F.col("id") == 1, names[F.col("c").cast("int")]).otherwise(texts[F.col("c").cast("int")]).alias("value")))
    made.write.parquet(str(tmp_path / "cells"))
    return spark.read.parquet(str(tmp_path / "cells"))


@pytest.fixture
def no_broadcast(spark):
    """Joins small tables as large ones."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set(name, before)
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_more_cells_go_to_more_tasks(spark, cells, no_broadcast, monkeypatch, tmp_path):
    monkeypatch.setattr(S, "CELLS_PER_TASK", 50)
    monkeypatch.setattr(S, "ROWS_PER_FILE", 100)
    S.normalize_sheets(cells).write.parquet(str(tmp_path / "normalized"))
    normalized = spark.read.parquet(str(tmp_path / "normalized"))
    assert normalized.count() == 2 * 300 * 3
    assert len(normalized.inputFiles()) > 30  # a file for each task
    S.write_sheet_tables(normalized, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.count() == 2 * 300 * 3 and len(written.inputFiles()) > 2


def test_sessions_sort_only_the_cells_they_need(spark, cells, no_broadcast):
    headers = S.sheet_headers(cells)
    sessions = training_session_list(S.present_cells(cells, headers), headers)
    assert "SortMergeJoin [file" not in sessions._jdf.queryExecution().executedPlan().toString()
    assert sessions.count() == 600 and {r.rig_name for r in sessions.select("rig_name").distinct().collect()} == {"B1"}
