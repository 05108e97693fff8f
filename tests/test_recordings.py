"""Recording sites, cache gaps and exports, with expected rows written by hand; all names are made up for the tests."""

import datetime as dt
from labcat.operators import electrodes as EL
from labcat.operators import nwb as NW
from labcat.sources.tables import SCHEMAS

SESSIONS = [("1_2024-01-01", 1), ("2_2024-01-01", 2)]


def test_electrodes_are_checked_and_counted_by_region(spark):
    site = lambda session, probe, channel, region, z=0.0: (session, probe, channel, 0.0, 0.0, z, None, region, None, None)
    one, two = SESSIONS[0][0], SESSIONS[1][0]
    rows = [site(one, "probeA", 1, "CA1"), site(one, "probeA", 1, "CA1"), site(one, "probeA", 0, "CA1"),
            site(one, "probeA", 2, "CA1"), site(one, "probeA", 2, "CA3"), site(one, "imec0", 1, "CA1"),
            site(one, "probeA", None, "CA1"), site(one, "probeA", None, "CA1", 1.0), site(two, "ProbeB", 1, None),
            site(two, "ProbeB", 3, "CA1"), site("3_2024-01-01", "probeA", 1, "CA1"), site(None, None, 5, "CA1")]
    groups = [(one, "probeA", None, 7, "B2"), (one, "probeA", None, 7, "B3"), (one, "imec0", None, None, None),
              (two, "ProbeB", None, None, None), ("3_2024-01-01", "probeA", None, None, None)]
    sessions = spark.createDataFrame(SESSIONS, "session_id string, subject bigint")
    groups = spark.createDataFrame(groups, SCHEMAS["electrode_groups"])
    checked = EL.check_electrodes(spark.createDataFrame(rows, SCHEMAS["electrodes"]), groups, sessions)
    found = sorted((str(r.session_id), str(r.group_name), r.id or -1, r.location, r.reason or "") for r in checked.collect())
    assert found == sorted([
        (one, "probeA", 1, "CA1", ""), (one, "probeA", -1, "CA1", "bad_channel"), (one, "probeA", 2, "CA1", "repeated_key"),
        (one, "probeA", 2, "CA3", "repeated_key"), (one, "imec0", 1, "CA1", "no_group"), (one, "probeA", -1, "CA1", ""),
        (one, "probeA", -1, "CA1", ""), (two, "ProbeB", 1, "", ""), (two, "ProbeB", 3, "CA1", ""),
        ("3_2024-01-01", "probeA", 1, "CA1", "no_group"), ("None", "None", 5, "CA1", "no_group")])
    loaded = checked.where("reason is null")
    assert {tuple(r.insertions) for r in EL.electrode_view(loaded, groups).where("group_name = 'probeA'").collect()} == {("B2", "B3")}
    assert list(map(tuple, EL.region_coverage(loaded, sessions, sessions.limit(1)).collect())) == [("CA1", 4, 2, 2, 2, 1)]


def test_stale_exports(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    root = "s3://lab-scratch/nwb"
    files = [("v0.0.10/a.nwb", at(5)), ("v0.0.9/a.nwb", at(9)), ("v0.0.9/b.nwb.zarr", at(5)), ("v0.0.9/c.nwb", at(5))]
    objects = spark.createDataFrame([(f"{root}/{p}", None, None, False, 1, t) for p, t in files], SCHEMAS["object_listing"])
    seconds = lambda day: int(at(day).replace(tzinfo=dt.timezone.utc).timestamp())
    requests = spark.createDataFrame([(s, s + "-raw") for s in "abcd"], "session_id string, asset_id string")
    assets = spark.createDataFrame([("a-raw", seconds(6)), ("b-raw", seconds(1)), ("c-raw", seconds(5)), ("d-raw", seconds(1))],
                                   "asset_id string, created bigint")
    annotated = spark.createDataFrame([("b", at(7))], "session_id string, annotated_at timestamp_ntz")
    found = NW.stale_exports(requests, assets, annotated, NW.current_exports(objects)).orderBy("session_id").collect()
    assert [tuple(r) for r in found] == [
        ("a", "newer_asset", f"{root}/v0.0.10/a.nwb", at(5), at(6)),
        ("b", "newer_annotation", f"{root}/v0.0.9/b.nwb.zarr", at(5), at(7)), ("d", "missing", None, None, at(1))]
