"""Superseded assets, status changes, probe status, training stages and declared rules; all rows are made up for the tests."""

import datetime as dt

from labcat.operators import reclaim as RE
from labcat.operators import records as RC
from labcat.operators import status as ST
from labcat.operators import targeting as TG
from labcat.operators import training as TR
from labcat.sources.objects import annotate_objects
from labcat.sources.tables import SCHEMAS


def test_only_older_unneeded_candidates_are_superseded(spark):
    candidates = [("s", "raw", x, t) for x, t in (("r1", 1), ("r2", 2), ("r3", 3), ("r4", 4))] + [
        ("s", "facemap", "f1", 5), ("s", "facemap", "f2", 5), ("t", "raw", "r9", 1)]
    picks = [("s", "raw", "r3", 3), ("s", "facemap", "f2", 5), ("t", "raw", "r9", 1)]
    schema = "session_id string, kind string, asset_id string, created long"
    closure = spark.createDataFrame([("f2", "r1"), ("f1", "r2")], "asset_id string, ancestor_id string")
    found = RE.superseded_assets(spark.createDataFrame(candidates * 2, schema), spark.createDataFrame(picks, schema),
                                 spark.createDataFrame([], "asset_id string"), closure)
    assert sorted(map(tuple, found.collect())) == [("s", "f1", "facemap", "f2"), ("s", "r2", "raw", "r3")]


def test_files_that_a_remaining_asset_shares_free_nothing(spark):
    listing = [("s3://b/old/x", 5), ("s3://b/old/x", 5), ("s3://b/old/sub/y", 7), ("s3://b/old/null", None),
               ("s3://b/both/x", 100), ("s3://b/older/x", 100), ("s3://b/old/kept/z", 100)]
    rows = [(path, path.rsplit("/", 1)[0], path.rsplit("/", 1)[1], False, size, None) for path, size in listing]
    roots = [("a", "s3://b/old"), ("b", "s3://b/both"), ("c", "s3://b/both"), ("d", "s3://b/old/kept"), ("e", None)]
    superseded = spark.createDataFrame([("s", x, "raw", "c") for x in "abe"],
                                       "session_id string, asset_id string, kind string, replaced_by string")
    freed = RE.freed_bytes(superseded, spark.createDataFrame(roots, "asset_id string, root string"),
                           annotate_objects(spark.createDataFrame(rows, SCHEMAS["object_listing"])))
    assert {r.asset_id: r.bytes for r in freed.collect()} == {"a": 12, "b": 0, "e": 0}


def test_status_changes_list_every_differing_value(spark):
    day = dt.date(2024, 1, 1)
    schema = "registered_id string, " + ", ".join(
        f"{c} {'date' if c == 'date' else 'int' if c.startswith('is_') else 'string'}" for c in ST.STATUS_COLUMNS)
    flags = [c for c in ST.STATUS_COLUMNS if c.startswith("is_")]
    row = lambda key, name, raw, **other: (key, day, name, raw, "", *[other.get(c, 0) for c in flags])
    new = [row("1", "a", "x", is_sorted=1), row("2", "b", "y", is_surface_channels_sorted=None), row("3", "c", "z")]
    old = [row("1", "a", "x", is_dlc_eye=1), row("2", "?", "y"), row("3", "c", "z")]
    found = ST.status_changes(spark.createDataFrame(new, schema), spark.createDataFrame(old, schema)).collect()
    assert set(map(tuple, found)) == {
        ("1", "is_sorted", "0", "1"), ("1", "is_dlc_eye", "1", "0"), ("2", "session_id", "?", "b"),
        ("2", "is_surface_channels_sorted", "0", None)}


def test_probe_status_is_complete_and_never_null(spark):
    frame = spark.createDataFrame
    status = TG.probe_status(
        frame([("s", True), ("t", True), ("u", False)], "session_id string, is_ephys boolean"),
        frame([("s", "A", "A1"), ("t", None, None)], "session_id string, letter string, hole string"),
        frame([("s", "probe_letters_to_skip", '"bC"'), ("t", "other", '"A"'), ("t", None, None)],
              "session_id string, option string, value string"),
        frame([("s", "x.ProbeA-AP.zarr"), ("s", "ProbeB-AP.dat"), ("s", "ProbeD-LFP.zarr"), ("t", None)], "session_id string, name string"),
        frame([("s", "ProbeE-AP_recording1")] * 2, "session_id string, name string"),
        frame([("s", "F"), ("s", "f")], "session_id string, probe string"))
    rows = {(r.session_id, r.probe): tuple(r)[2:] for r in status.collect()}
    nothing = (None, False, False, False, False)
    assert len(rows) == status.count() == 12 and all(rows["t", x] == nothing for x in "ABCDEF")
    assert [rows["s", x] for x in "ABCDEF"] == [
        ("A1", False, True, False, False), nothing, (None, True, False, False, False), nothing,
        (None, False, False, True, False), (None, False, False, False, True)]


def test_a_return_to_an_earlier_task_starts_a_new_stage(spark):
    sessions = [("one", "1", "1.5"), ("one", "0", ""), ("", "1", "n/a"), ("one", "01", "-.5"), ("one", "1", "+2."), ("one", "", "1e3")]
    rows = [(7, "f", k, dt.datetime(2024, 1, 1 + k), dt.date(2024, 1, 1 + k), *s) for k, s in enumerate(sessions)]
    found = TR.stage_progress(spark.createDataFrame(rows[::-1], (
        "subject long, file string, row_id int, start_time timestamp_ntz, session_date date, task_version string, "
        "pass string, dprime_same_modality string"))).orderBy("stage").collect()
    day = lambda k: dt.date(2024, 1, k)
    assert list(map(tuple, found)) == [(7, 1, "one", day(1), day(2), 2, 1, 1.5), (7, 2, "", day(3), day(3), 1, 1, None),
                                       (7, 3, "one", day(4), day(6), 3, 1, 0.75)]


def test_declared_rules_count_repeated_rows_and_pass_nulls(spark):
    tables = {
        "subjects": spark.createDataFrame([(1, "M"), (2, ""), (3, "x"), (4, None)], "subject long, sex string"),
        "sessions": spark.createDataFrame([("s", 1), ("t", 9), ("u", None)], "session_id string, subject long"),
        "data_assets": spark.createDataFrame([("a",), ("a",), ("b",)], "asset_id string"),
        "epochs": spark.createDataFrame([("s", 0.0, 1.0)] * 3 + [("s", 0.0, None)] * 2 + [("?", 0.0, 1.0)],
                                        "session_id string, start_time double, stop_time double"),
        "electrode_groups": spark.createDataFrame([("s", "ProbeA"), ("s", "imec"), (None, "probeB")], "session_id string, name string"),
        "electrodes": spark.createDataFrame([("s", "ProbeA", 1), ("s", "probeA", 1), ("s", "ProbeA", 0), ("s", None, None)],
                                            "session_id string, group_name string, channel_index long")}
    counted = RC.count_rule_values(tables, RC.EXPERIMENT_RULES, RC.EXPERIMENT_KEYS)
    broken = RC.broken_rows(counted, RC.EXPERIMENT_RULES, RC.EXPERIMENT_KEYS)
    assert {(r.table, r.rule, r.key, r.n) for r in broken.where("table in ('subjects', 'electrodes')").collect()} == {
        ("subjects", "sex", '{"subject":3}', 1),
        ("electrodes", "channel", '{"session_id":"s","group_name":"ProbeA","channel_index":0}', 1),
        ("electrodes", "group", '{"session_id":"s","group_name":"probeA","channel_index":1}', 1)}
    assert {tuple(r) for r in RC.rule_summary(counted, broken, RC.EXPERIMENT_RULES).collect()} == {
        ("subjects", "sex", 4, 1), ("sessions", "subject", 3, 1), ("data_assets", "key", 3, 2), ("epochs", "key", 6, 3),
        ("epochs", "session", 6, 1), ("electrode_groups", "key", 3, 0), ("electrode_groups", "session", 3, 0),
        ("electrode_groups", "name", 3, 1), ("electrodes", "key", 4, 0), ("electrodes", "channel", 4, 1), ("electrodes", "group", 4, 1)}
