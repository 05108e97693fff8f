"""Results do not depend on input row order or file split: the tables are rewritten shuffled and re-run."""

import os

import pytest
from pyspark.sql import functions as F

from labcat.plans import catalog, jobs, reports
from labcat.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def shuffled(spark, data_dir, tmp_path_factory):
    src = os.path.join(data_dir, "odd")
    dst = str(tmp_path_factory.mktemp("shuffled"))
    for name in SCHEMAS:
        (read_table(spark, src, name).orderBy(F.rand(7)).repartition(5)
         .write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet")))
    return src, dst


@pytest.mark.parametrize("job", [catalog.session_status_table, catalog.session_registry_build,
                                 catalog.training_session_list, catalog.raw_file_listing, catalog.sorted_asset_pick,
                                 jobs.job_ledger_ingest, jobs.queue_run_plan, reports.manifest_export_json,
                                 reports.ledger_export_json, reports.asset_lineage_closure])
def test_same_rows_after_shuffle(spark, shuffled, job):
    src, dst = shuffled
    a = sorted(map(str, job(spark, src).collect()))
    b = sorted(map(str, job(spark, dst).collect()))
    assert a == b
