"""Published tables: whole versions only, and the tables that jobs publish read back."""

import os

import pytest
from pyspark.sql import functions as F
from labcat.plans import catalog, jobs, reports
from labcat.plans.context import Catalog
from labcat.sources import exports
from labcat.sources.published import publish, publish_table, published_folder, read_published
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def same(a, b):
    assert_same_rows(a.collect(), b.select(*a.columns).collect())


def test_a_version_is_current_only_when_it_is_whole(spark, tmp_path):
    base = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, base)
    first = publish_table(spark.range(3), base)

    def dies(path):
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped halfway")

    with pytest.raises(RuntimeError):
        publish(spark, base, dies)
    assert read_published(spark, base).count() == 3
    publish_table(spark.range(5), base)
    assert read_published(spark, base).count() == 5 and first.count() == 3


def test_status_table(spark, folder, tmp_path):
    out = str(tmp_path / "status")
    for _ in range(2):
        status = catalog.session_status_table(spark, folder, out)
        same(status, read_published(spark, out))


def test_checked_tables(spark, folder, tmp_path):
    for job in (catalog.manifest_ingest, catalog.asset_catalog_ingest):
        out = str(tmp_path / job.__name__)
        rows = job(spark, folder, out)
        keyed, others = (read_published(spark, out, name) for name in ("keyed", "quarantined"))
        same(rows.where("reason is null"), keyed)
        same(rows.where("reason is not null"), others)
        assert keyed.count() and (others.count() or job is catalog.manifest_ingest)


def test_sheet_tables_and_inventory(spark, folder, tmp_path):
    sheets, inventory = str(tmp_path / "sheets"), str(tmp_path / "inventory")
    rows = catalog.training_sheets_normalize(spark, folder, sheets)
    schema = "row_id int, column string, value string, file string, sheet string"
    same(rows, spark.read.schema(schema).parquet(published_folder(spark, sheets)))
    same(catalog.object_inventory_ingest(spark, folder, inventory), read_published(spark, inventory))


def test_manifest_with_imported_recordings(spark, folder, tmp_path):
    out = str(tmp_path / "manifest")
    new = catalog.tracking_sheet_import(spark, folder, out).where("is_new")
    manifest = Catalog(spark, folder).t.manifest_entries
    written = read_published(spark, out)
    assert written.count() == manifest.count() + new.count() and written.columns == manifest.columns
    assert {row.source_path for row in new.collect()} <= {row.source_path for row in written.collect()}


def test_documents(spark, folder, tmp_path):
    manifest, queues = str(tmp_path / "manifest"), str(tmp_path / "queues")
    reports.manifest_export_json(spark, folder, manifest)
    back = exports.read_manifest_documents(spark, published_folder(spark, manifest))
    assert back.count() == Catalog(spark, folder).t.manifest_entries.count()
    documents = reports.ledger_export_json(spark, folder, queues)
    again = exports.ledger_documents(exports.read_ledger_documents(spark, published_folder(spark, queues)))
    same(documents, again)


def test_options_that_are_no_json_are_kept(spark, tmp_path):
    entries = spark.createDataFrame(
        [(k, "m", "ephys", "p", f"path{k}", options) for k, options in enumerate(["{bad json", '{"a": [1, "x"]}', None])],
        "entry_pos long, manifest_file string, session_type string, project string, source_path string, session_kwargs string").select(
        "*", *(F.lit(None).cast(kind).alias(name) for name, kind in (("idx", "int"), ("day", "int"), ("ephys_day", "int"), ("notes", "string"),
                                                                    ("issues", "array<string>"))))
    exports.write_manifest_documents(exports.manifest_documents(entries), str(tmp_path / "m"))
    back = {row.source_path: row.session_kwargs for row in exports.read_manifest_documents(spark, str(tmp_path / "m")).collect()}
    assert back == {"path0": "{bad json", "path1": '{"a":[1,"x"]}', "path2": None}


def test_ledgers(spark, folder, tmp_path):
    entries = jobs.JobsCatalog(spark, folder).ledger.count()
    outs = [str(tmp_path / name) for name in ("refreshed", "appended", "sorting")]
    refreshed = jobs.job_ledger_refresh(spark, folder, outs[0])
    same(refreshed.select("process", "session_id", "queue_pos", F.col("job_id").alias("id")),
         read_published(spark, outs[0]).select("process", "session_id", "queue_pos", "job.id"))
    appended = jobs.queue_backlog_enqueue(spark, folder, outs[1])
    assert read_published(spark, outs[1]).count() == entries + appended.count()
    sorting = jobs.sorting_queue_upsert(spark, folder, outs[2])
    same(sorting, read_published(spark, outs[2]).where("process = 'sorting'").select("session_id", "queue_pos", F.col("job.id").alias("job_id"), F.col("job.state").alias("state")))


def test_a_second_cycle_adds_nothing(spark, folder, tmp_path):
    out = str(tmp_path / "cycle")
    first = jobs.processing_cycle(spark, folder, out)
    old, added = jobs.job_ledger_refresh(spark, folder), jobs.queue_backlog_enqueue(spark, folder)
    place = ["process", "session_id", "queue_pos"]
    same(old.select(*place).unionByName(added.select(*place)), first)
    assert first.join(added, place).where("job is not null").count() == 0
    plan = jobs.queue_run_plan(spark, folder).select(*place, "input_asset_id")
    same(plan.where("input_asset_id is not null"), first.join(old.select(*place), place).where("action = 'run'"))
    assets = jobs.result_asset_publication(spark, folder)
    assert assets.count() == read_published(spark, out, "new_assets").count() > 0
    finished = first.where("action = 'publish'").select("process", "session_id", F.col("job.id").alias("job_id"))
    assert finished.exceptAll(assets.select("process", "session_id", "job_id")).count() == 0 < finished.count()
    ledger = read_published(spark, out, "ledger")
    assert ledger.schema["job"].dataType == Catalog(spark, folder).t.job_ledger.schema["job"].dataType
    same(first, jobs.processing_cycle(spark, folder, out, ledger=ledger))
