"""Jobs whose results are compared in Python: option values as parsed JSON, quantiles within their rank error."""

import json
import math
import os
from collections import defaultdict

import duckdb
import pytest

from labcat.plans import catalog, jobs, sql_statements
from labcat.sources.tables import SCHEMAS


def _duck(root):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_options_as_parsed_json(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    reg_sql = sql_statements.statements()["session_registry_build"]
    reg = _duck(root).sql(reg_sql).fetchall()
    want = {}
    for row in reg:
        sid, kwargs = row[3], row[9]
        try:
            obj = json.loads(kwargs) if kwargs is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict) and obj:
            for k, v in obj.items():
                want[(sid, k)] = v
        else:
            want[(sid, None)] = None
    got = {(r.session_id, r.option): (None if r.value is None else json.loads(r.value))
           for r in catalog.session_options(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runtime_quantiles_within_rank_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = _duck(root)
    pairs = con.sql("""
        SELECT DISTINCT l.process, c.job_id, c.run_time FROM job_ledger l JOIN computations c ON c.job_id = l.job.id
        WHERE c.state = 'completed' AND c.run_time IS NOT NULL""").fetchall()
    values = defaultdict(list)
    for process, _, rt in pairs:
        values[process].append(rt)
    got = {r.process: r for r in jobs.job_runtime_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for process, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[process]
        assert r.n_jobs == n
        for q, v in ((0.5, r.p50_run_time), (0.9, r.p90_run_time)):
            exact = max(math.ceil(q * n), 1)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(0.01 * n, 0), (process, q, v)
