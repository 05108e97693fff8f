"""Small cases with expected rows written by hand; all names and ids are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labcat.functions.options import json_object
from labcat.operators import files as FL
from labcat.operators import jobs as J
from labcat.operators import lineage as L
from labcat.operators import queue as Q
from labcat.operators import registry as R
from labcat.operators import reports as RP
from labcat.operators import training as TR
from labcat.sources import exports as EX
from labcat.sources.tables import SCHEMAS

ASSETS = "asset_id string, provenance array<string>"


def pairs(df):
    return sorted((r.asset_id, r.ancestor_id, r.hops) for r in df.collect())


@pytest.mark.parametrize("parents, expected", [
    ({"b": ["a"], "c": ["b"], "d": ["c"]},
     [("b", "a", 1), ("c", "a", 2), ("c", "b", 1), ("d", "a", 3), ("d", "b", 2), ("d", "c", 1)]),
    ({"b": ["a"], "c": ["a"], "d": ["b", "c", "a"]},
     [("b", "a", 1), ("c", "a", 1), ("d", "a", 1), ("d", "b", 1), ("d", "c", 1)]),
    ({"a": ["b"], "b": ["a"]}, [("a", "a", 2), ("a", "b", 1), ("b", "a", 1), ("b", "b", 2)]),
])
def test_lineage_of_chain_diamond_and_cycle(spark, parents, expected):
    assert pairs(L.lineage_closure(spark.createDataFrame(list(parents.items()), ASSETS))) == expected


def test_only_whole_json_objects_are_options(spark):
    texts = ["{'a':1}", '{"a":1} x', '{"a":NaN}', "[1]", "", None, '{"a":1},{"b":2}', "{}", '{"a":[1]}', '{"a":1,"a":2}']
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "session_id string, session_kwargs string")
    valid = rows.where(json_object(F.col("session_kwargs")).isNotNull()).select("session_id").collect()
    assert sorted(int(r[0]) for r in valid) == [7, 8, 9]
    options = {(r.session_id, r.option, r.value) for r in R.session_options(rows).collect() if r.option}
    assert options == {("8", "a", "[1]"), ("9", "a", "2")}


def test_queues_may_share_positions(spark, tmp_path):
    ledger = spark.createDataFrame([("sorting", "600042_2022-10-06", 1, None), ("dlc_eye", "600042_2022-10-06", 1, None),
                                    ("dlc_eye", "600042_2022-10-07", 2, ("j", "n", 1, 2, "completed", None, True))],
                                   SCHEMAS["job_ledger"])
    assert J.ledger_ingest(ledger).count() == 3
    EX.write_ledger_documents(EX.ledger_documents(ledger), str(tmp_path / "queues"))
    back = EX.read_ledger_documents(spark, str(tmp_path / "queues"))
    assert J.ledger_ingest(back).count() == 3
    backlog = spark.createDataFrame([("sorting_qc", "600042_2022-10-06", dt.date(2022, 10, 6)),
                                     ("dlc_eye", "600042_2022-10-08", dt.date(2022, 10, 8))],
                                    "process string, session_id string, session_date date")
    after = Q.append_to_ledger(ledger, Q.enqueue_backlog(backlog, J.ledger_ingest(ledger)))
    assert J.ledger_ingest(after).count() == 5
    assert Q.enqueue_backlog(backlog, J.ledger_ingest(after)).count() == 0


def test_new_tracking_rows_keep_their_injection(spark):
    imported = spark.createDataFrame(
        [("f", 2, "p1", 1, "AF", "control", True), ("f", 3, "p2", 2, "", None, True), ("f", 4, "p3", 3, "", "perturbation", False)],
        "file string, row_pos int, source_path string, day int, probe_letters_to_skip string, injection string, is_new boolean")
    manifest = spark.createDataFrame([], SCHEMAS["manifest_entries"])
    rows = TR.tracking_manifest_rows(imported, manifest, "m.yaml").orderBy("entry_pos").collect()
    assert [(r.source_path, r.session_kwargs) for r in rows] == [
        ("p1", '{"probe_letters_to_skip":"AF","is_injection_control":true}'), ("p2", None)]


def test_training_sessions_need_real_times_and_headers(spark):
    sheet = lambda source, name, row, column, value: (f"sheets/{source}/x.xlsx", name, row, column, 1, value)
    present = spark.createDataFrame(
        [sheet("training", "600042", 1, "start_time", "2023-01-01 10:00:60"),
         sheet("training", "600042", 2, "start_time", "2023-01-02 10:00:59"),
         sheet("training", "600043", 1, "start_time", "2023-01-03 09:00:00")],
        "file string, sheet string, row_id int, column string, col_pos int, value string")
    headers = present.select("file", "sheet", "column", "col_pos").distinct().union(spark.createDataFrame(
        [("sheets/training_nsb/y.xlsx", "600043", "start_time", 1)], "file string, sheet string, column string, col_pos int"))
    rows = TR.training_session_list(present, headers).collect()
    assert [(r.subject, r.start_time) for r in rows] == [(600042, dt.datetime(2023, 1, 2, 10, 0, 59))]


def test_annotation_folder_may_begin_with_another_date(spark):
    sessions = spark.createDataFrame([("600042_2022-10-06", 600042, dt.date(2022, 10, 6), 1, True)],
                                     "session_id string, subject long, session_date date, experiment_day int, is_ephys boolean")
    path = "s3://lab-scratch/ccf-annotations/ibl/600042/2023-01-01_600042_2022-10-06/ProbeB/ccf_channel_results.json"
    inventory = spark.createDataFrame([(path, path.rpartition("/")[0], "ccf_channel_results.json")],
                                      "path string, parent string, name string")
    assert [tuple(r) for r in FL.annotation_files(sessions, inventory).collect()] == [
        ("600042_2022-10-06", "ibl", "B", path)]


def test_orphans_name_what_is_broken(spark):
    made = [("raw", "r", None, True, False), ("sorted", "s", ["raw"], False, True), ("alone", "n", None, False, True),
            ("lost", "n", ["gone", None], False, True), ("loop", "n", ["alone"], False, True)]
    assets = spark.createDataFrame([(a, p, 1, {}) for a, _, p, _, _ in made],
                                   ASSETS + ", created long, custom_metadata map<string,string>")
    classes = spark.createDataFrame([(a, n, raw, False, result) for a, n, _, raw, result in made],
                                    "asset_id string, name string, is_raw boolean, is_sorted boolean, is_result boolean")
    found = L.orphan_results(classes, assets, L.lineage_closure(assets)).collect()
    assert {(r.asset_id, r.reason) for r in found} == {
        ("alone", "no_provenance"), ("lost", "unknown_parents"), ("loop", "no_raw_ancestor")}


def test_outdated_result_has_no_current_source(spark):
    outputs = spark.createDataFrame([("s", "facemap", "old_out"), ("s", "dlc", "new_out")], "session_id string, process string, asset_id string")
    matches = spark.createDataFrame([("s", "raw1", True, 1), ("s", "raw2", True, 2)], "session_id string, asset_id string, is_raw boolean, created long")
    closure = spark.createDataFrame([("old_out", "raw1"), ("new_out", "raw1"), ("new_out", "raw2")], "asset_id string, ancestor_id string")
    picks = spark.createDataFrame([("s", "raw2")], "session_id string, asset_id string")
    assert [tuple(r) for r in L.outdated_results(outputs, matches, picks, closure).collect()] == [
        ("s", "facemap", "old_out", "raw1", "raw2")]


def test_latency_ignores_outputs_before_the_upload(spark):
    day = 86400
    matches = spark.createDataFrame(
        [("s", "raw", 10 * day, True, False), ("s", "x_dlc", 9 * day, False, False), ("s", "x_dlc", 12 * day, False, False),
         ("t", "raw", 11 * day, True, False)], "session_id string, name string, created long, is_raw boolean, is_sorted boolean")
    rows = RP.processing_latency(matches, spark.createDataFrame([("dlc",)], "process string")).collect()
    assert [tuple(r) for r in rows] == [("dlc", dt.date(1970, 1, 1), 2, 1, 2.0, 2.0)]
