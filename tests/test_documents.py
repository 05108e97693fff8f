"""Manifest and queue documents written as JSON and read back give the same rows in the same order."""

import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from labcat.sources import exports as EX
from labcat.sources import manifest as SM
from labcat.sources.tables import read_table


def _norm_kwargs(v):
    return None if v is None else json.dumps(json.loads(v), sort_keys=True)


def test_manifest_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    entries = read_table(spark, root, "manifest_entries")
    out = str(tmp_path / "manifest")
    EX.write_manifest_documents(EX.manifest_documents(entries), out)
    back = EX.read_manifest_documents(spark, out)
    assert SM.manifest_ingest(back).count() == entries.count()
    section = Window.partitionBy("manifest_file", "session_type", "project").orderBy("entry_pos")
    back = back.withColumn("pos", F.row_number().over(section) - 1)
    got = sorted((r.manifest_file, r.session_type, r.project, r.pos, r.source_path, r.idx, r.day, r.ephys_day,
                  _norm_kwargs(r.session_kwargs), r.notes, tuple(r.issues)) for r in back.collect())
    rows = entries.orderBy("entry_pos").collect()
    want, pos = [], {}
    for r in rows:
        key = (r.manifest_file, r.session_type, r.project)
        p = pos.get(key, 0)
        pos[key] = p + 1
        want.append((r.manifest_file, r.session_type, r.project, p, r.source_path, r.idx, r.day, r.ephys_day,
                     _norm_kwargs(r.session_kwargs) if r.session_kwargs not in (None,) else None, r.notes,
                     tuple(r.issues or [])))
    assert got == sorted(want)


def test_ledger_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    ledger = read_table(spark, root, "job_ledger")
    docs = EX.ledger_documents(ledger)
    for d in docs.collect():
        json.loads(d.document)
    out = str(tmp_path / "ledger")
    EX.write_ledger_documents(docs, out)
    back = EX.read_ledger_documents(spark, out)
    led = ledger.dropDuplicates(["process", "queue_pos"])
    last = led.groupBy("process", "session_id").agg(F.max("queue_pos").alias("queue_pos"))
    kept = led.join(last, ["process", "session_id", "queue_pos"], "inner")
    want = {}
    for r in kept.orderBy("queue_pos").collect():
        want.setdefault(r.process, []).append((r.session_id, None if r.job is None else tuple(r.job)))
    got = {}
    for r in back.orderBy("queue_pos").collect():
        got.setdefault(r.process, []).append((r.session_id, None if r.job is None else tuple(r.job)))
    assert got == want
