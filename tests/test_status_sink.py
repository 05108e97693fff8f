"""The status table writer replaces the previous table and writes rows newest date first."""

import glob
import os

import pyarrow.parquet as pq

from labcat.operators.status import STATUS_COLUMNS, write_status
from labcat.plans.context import Catalog


def test_write_status_replaces_and_orders(spark, data_dir, tmp_path):
    status = Catalog(spark, os.path.join(data_dir, "odd")).status
    out = str(tmp_path / "status")
    write_status(status, out)
    write_status(status, out)
    back = spark.read.parquet(out)
    assert back.columns == STATUS_COLUMNS
    assert back.count() == status.count()
    dates = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.parquet"))):
        dates.extend(pq.read_table(part, columns=["date"]).column("date").to_pylist())
    assert len(dates) == status.count()
    assert dates == sorted(dates, reverse=True)
