"""Asset classes, acquisition numbering and picks on small hand-built catalogs (made up for the tests)."""

import datetime as dt

from labcat.operators import assets as A
from labcat.sources.tables import SCHEMAS

D = dt.date


def _assets(spark, rows):
    full = []
    for r in rows:
        base = dict(asset_id=None, name=None, type="dataset", created=0, mount=None, files=None, tags=None,
                    custom_metadata=None, source_bucket=None, provenance=None, sorter=None,
                    is_sorting_analyzer=None, is_sorting_error=None)
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, SCHEMAS["data_assets"])


def _sessions(spark, rows):
    return spark.createDataFrame(rows, "subject bigint, session_date date, idx int, session_id string")


def test_classes_treat_null_tags_and_metadata_as_empty(spark):
    df = _assets(spark, [
        dict(asset_id="a", name="ecephys_600042_2022-10-06_10-13-20_sorted_2023-01-01_00-00-00", tags=["raw"]),
        dict(asset_id="b", name="ecephys_600042_2022-10-06_10-13-20", custom_metadata={"data level": "raw data"}),
        dict(asset_id="c", name="x", type="result"),
        dict(asset_id="c", name="x", type="result"),  # a repeated catalog row
    ])
    out = {r.asset_id: r for r in A.asset_classes(df).collect()}
    assert len(out) == 3
    assert (out["a"].is_sorted, out["a"].is_raw, out["a"].is_result) == (True, False, False)
    assert (out["b"].is_sorted, out["b"].is_raw) == (False, True)
    assert (out["c"].is_raw, out["c"].is_result) == (False, True)


def test_acquisition_index_numbers_start_times_and_prefers_ecephys(spark):
    df = _assets(spark, [
        dict(asset_id="1", name="behavior_600042_2022-10-06_09-00-00"),
        dict(asset_id="2", name="ecephys_600042_2022-10-06_09-00-00"),
        dict(asset_id="3", name="ecephys_600042_2022-10-06_11-00-00_dlc_eye_2023-01-01_00-00-00"),
        dict(asset_id="4", name=" ecephys_600042_2022-10-06_08-00-00"),  # leading space: not an acquisition
        dict(asset_id="5", name="ecephys_600042_2022-10-06_25-00-00"),   # impossible hour
    ])
    idx = A.acquisition_index(A.keyed_assets(df)).orderBy("acq_time").collect()
    assert [(r.acq_time, r.idx, r.acquisition_id, r.n_assets) for r in idx] == [
        ("09:00:00", 0, "ecephys_600042_2022-10-06_09-00-00", 2),
        ("11:00:00", 1, "ecephys_600042_2022-10-06_11-00-00", 1),
    ]


def test_raw_pick_prefers_ecephys_then_latest(spark):
    raw = {"data level": "raw data"}
    df = _assets(spark, [
        dict(asset_id="b1", name="behavior_600042_2022-10-06_09-00-00", created=300, custom_metadata=raw),
        dict(asset_id="e1", name="ecephys_600042_2022-10-06_09-00-00", created=100, custom_metadata=raw,
             source_bucket={"origin": "aws", "bucket": "raw", "prefix": "ecephys_600042_2022-10-06_09-00-00"}),
        dict(asset_id="e2", name="ecephys_600042_2022-10-06_09-00-00", created=100, custom_metadata=raw),
    ])
    keyed = A.keyed_assets(df)
    ind = A.indexed_assets(keyed, A.acquisition_index(keyed))
    m = A.session_asset_matches(_sessions(spark, [(600042, D(2022, 10, 6), 0, "600042_2022-10-06")]), ind)
    pick = A.raw_asset_pick(m).collect()
    assert [(p.asset_id, p.root) for p in pick] == [("e2", None)]


def test_sorted_pick_flags_errors(spark):
    def s(i, created, err):
        return dict(asset_id=i, name=f"ecephys_600042_2022-10-06_09-00-00_sorted_{i}", created=created,
                    sorter="kilosort2_5", is_sorting_error=err)
    df = _assets(spark, [s("g1", 100, False), s("x2", 200, True), s("g0", 50, None),
                         dict(asset_id="k4", name="ecephys_600042_2022-10-06_09-00-00_sorted_k4", created=900,
                              sorter="kilosort4")])
    keyed = A.keyed_assets(df)
    ind = A.indexed_assets(keyed, A.acquisition_index(keyed))
    m = A.session_asset_matches(_sessions(spark, [(600042, D(2022, 10, 6), 0, "s")]), ind)
    p = A.sorted_asset_pick(m).first()
    assert (p.asset_id, p.all_errored, p.newer_errored) == ("g1", False, True)
    only_err = _assets(spark, [s("x1", 1, True), s("x2", 2, True)])
    keyed = A.keyed_assets(only_err)
    ind = A.indexed_assets(keyed, A.acquisition_index(keyed))
    m = A.session_asset_matches(_sessions(spark, [(600042, D(2022, 10, 6), 0, "s")]), ind)
    p = A.sorted_asset_pick(m).first()
    assert (p.asset_id, p.all_errored, p.newer_errored) == ("x2", True, False)


def test_locations(spark):
    df = _assets(spark, [
        dict(asset_id="a", name="n", source_bucket={"origin": "gcp", "bucket": "b", "prefix": "p"}),
        dict(asset_id="b", name="n", source_bucket={"origin": "aws", "bucket": "b", "prefix": None}),
        dict(asset_id="c", name="n", source_bucket={"origin": "local", "bucket": "b", "prefix": "p"}),
        dict(asset_id="d", name="n", source_bucket={"origin": "aws", "bucket": None, "prefix": "p"}),
        dict(asset_id="e", name="n"),
    ])
    out = {r.asset_id: (r.source_root, r.result_root, r.reason) for r in A.asset_locations(df).collect()}
    assert out == {
        "a": ("gs://b/p", "s3://b/a", None),
        "b": ("s3://b/", "s3://b/b", None),
        "c": (None, "s3://b/c", "unknown_origin"),
        "d": (None, "s3://lab-results/d", "no_bucket"),
        "e": (None, "s3://lab-results/e", "no_source"),
    }


def test_scan_assets_pushes_filters(spark, data_dir):
    import os

    from labcat.sources.tables import read_table, scan_assets

    root = os.path.join(data_dir, "sf0.01")
    full = read_table(spark, root, "data_assets")
    some = [r.asset_id for r in full.select("asset_id").limit(3).collect()]
    picked = scan_assets(spark, root, asset_ids=some)
    assert sorted({r.asset_id for r in picked.collect()}) == sorted(set(some))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(asset_id" in plan
    by_subject = scan_assets(spark, root, subjects=[600042])
    names = [r.name for r in by_subject.collect()]
    assert names and all(n.startswith(("ecephys_600042_", "behavior_600042_")) for n in names)
    assert "StringStartsWith(name" in by_subject._jdf.queryExecution().executedPlan().toString()
