"""Appending to and merging into queues are idempotent; the queue rows are made up for the tests."""

from labcat.operators import jobs as J
from labcat.operators import queue as Q
from labcat.sources.tables import SCHEMAS


def test_append_then_rerun_appends_nothing(spark):
    led = spark.createDataFrame([("dlc_eye", "600042_20221006", 4, None)], SCHEMAS["job_ledger"])
    backlog = spark.createDataFrame(
        [("dlc_eye", "600042_2022-10-06", None), ("dlc_eye", "600042_2022-10-07", None)],
        "process string, session_id string, session_date date")
    added = Q.enqueue_backlog(backlog, J.ledger_ingest(led))
    assert [(r.session_id, r.queue_pos) for r in added.collect()] == [("600042_2022-10-07", 5)]
    after = Q.append_to_ledger(led, added)
    assert Q.enqueue_backlog(backlog, J.ledger_ingest(after)).count() == 0


def test_upsert_twice_is_stable(spark):
    led = spark.createDataFrame([
        ("sorting", "600042_20221006", 1, ("j1", "n", 1, 2, "running", None, None)),
        ("sorting", "600042_2022-10-07", 2, ("j2", "n", 1, 2, "completed", "succeeded", True)),
    ], SCHEMAS["job_ledger"])
    changes = spark.createDataFrame([("600042_2022-10-06",), ("600042_2022-10-09",)], "session_id string")
    once = Q.upsert_sorting_queue(J.ledger_ingest(led), changes)
    rows = {r.queue_pos: (r.session_id, r.job_id) for r in once.collect()}
    assert rows == {1: ("600042_20221006", None), 2: ("600042_2022-10-07", "j2"), 3: ("600042_2022-10-09", None)}
    merged = Q.merge_sorting_queue(led, once)
    twice = Q.upsert_sorting_queue(J.ledger_ingest(merged), changes)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_sequential_positions_match_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from labcat.functions.numbering import sequential_positions

    df = spark.range(0, 2000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 2003).alias("k"))
    got = sequential_positions(df, ["k"], ["g"], partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k")).cast("bigint"))
    assert got.select("g", "k", "pos").exceptAll(want).count() == 0 and got.count() == 2000
    whole = sequential_positions(df, ["g", "k"], partitions=5)
    assert sorted(r.pos for r in whole.collect()) == list(range(1, 2001))


def test_scratch_tables_are_removed(spark):
    import os

    from labcat.session import remove_scratch, write_and_read

    t = write_and_read(spark.range(10), "probe")
    assert t.count() == 10
    paths = [p for p in t.inputFiles()]
    assert remove_scratch(spark) >= 1
    assert not any(os.path.exists(p.replace("file:", "")) for p in paths)
