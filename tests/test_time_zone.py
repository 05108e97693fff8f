"""Job results do not depend on the session time zone: all times are naive UTC."""

import os

import pytest

from labcat.plans import jobs, reports, catalog


@pytest.mark.parametrize("job", [jobs.result_asset_publication, reports.subject_ages, jobs.stalled_jobs,
                                 reports.storage_by_asset_kind, jobs.sorting_rerun_candidates,
                                 catalog.training_session_list])
def test_same_rows_in_another_zone(spark, data_dir, job):
    root = os.path.join(data_dir, "sf0.01")
    before = sorted(map(str, job(spark, root).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(map(str, job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
