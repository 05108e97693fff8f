"""The job state stream equals the batch answer after late rows, repeats and a restart (observations made up)."""

import datetime as dt

from pyspark.sql import functions as F

from labcat.operators.jobs import latest_observations
from labcat.sources.tables import SCHEMAS
from labcat.streaming import jobs as SJ


def _obs(spark, rows):
    full = [(e, dt.datetime(2025, 1, 1) + dt.timedelta(hours=h), dt.datetime(2025, 1, 1) + dt.timedelta(hours=a),
             j, "n", 1, None, s, None, None, None) for e, h, a, j, s in rows]
    return spark.createDataFrame(full, SCHEMAS["job_observations"])


def test_restart_and_late_rows(spark, tmp_path):
    first = [(1, 1, 1, "a", "initializing"), (2, 5, 2, "a", "running"), (3, 2, 3, "b", "running")]
    second = [(4, 3, 10, "a", "completed"),     # late and older than the kept one: no change
              (2, 5, 11, "a", "running"),       # repeated delivery
              (5, 9, 12, "b", "completed"), (6, 1, 13, "c", "running")]
    inp, out, ck = tmp_path / "in", tmp_path / "out", tmp_path / "ck"
    _obs(spark, first).write.parquet(str(inp / "p1"))
    SJ.start_job_state_stream(SJ.read_observation_stream(spark, f"{inp}/*"), str(out), str(ck)).awaitTermination()
    _obs(spark, second).write.parquet(str(inp / "p2"))
    SJ.start_job_state_stream(SJ.read_observation_stream(spark, f"{inp}/*"), str(out), str(ck)).awaitTermination()
    got = {r.job_id: (r.event_id, r.state) for r in SJ.read_job_states(spark, str(out)).collect()}
    want = {r.job_id: (r.event_id, r.state) for r in latest_observations(_obs(spark, first + second)).collect()}
    assert got == want == {"a": (2, "running"), "b": (5, "completed"), "c": (6, "running")}
    assert spark.read.parquet(str(out)).select("batch").distinct().count() == 2
