"""Jobs over the session registry, the asset catalog and the object inventory.

Each function reads the snapshot tables under ``root`` and returns the
result as a DataFrame with a fixed column order. Jobs with an ``output``
publish their tables in that folder, by default one of the run's scratch
folders, and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.operators import assets as A
from labcat.operators import files as FL
from labcat.operators import registry as R
from labcat.operators import status as ST
from labcat.operators import training as TR
from labcat.functions.keys import with_session_key
from labcat.plans.context import Catalog, materialize
from labcat.session import scratch_path
from labcat.sources.manifest import MANIFEST_INGEST_COLUMNS
from labcat.sources.objects import INVENTORY_COLUMNS, object_inventory
from labcat.sources.published import publish, publish_checked, publish_table
from labcat.sources.sheets import present_cells, sheet_headers, write_sheet_tables
from labcat.sources.workbooks import compare_with_cells, current_cells, decode_workbooks


# status ---------------------------------------------------------------------
def session_status_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Replaces the processing status table: one row per ephys session, newest date first."""
    status = Catalog(spark, root).status
    folder = publish(spark, output or scratch_path(spark, "status"), lambda path: ST.write_status(status, path))
    return ST.order_status(spark.read.parquet(folder))


def session_upload_flags(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).upload_flags


def session_video_flags(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).video_flags


def session_ephys_flags(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).ephys_flags


# registry ---------------------------------------------------------------------
def session_registry_build(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).registry


def manifest_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the manifest entries keyed by session and, apart, those whose path names none."""
    written = publish_checked(Catalog(spark, root).manifest, output or scratch_path(spark, "manifest"))
    return written.select(*MANIFEST_INGEST_COLUMNS)


def experiment_day(spark: SparkSession, root: str) -> DataFrame:
    return R.experiment_day(Catalog(spark, root).manifest).select("entry_pos", "session_id", "experiment_day")


def training_sheets_normalize(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes one table for each sheet of the workbooks, with normalized column names and values."""
    sheets = materialize(Catalog(spark, root).normalized_sheets, "normalized-sheets")
    publish(spark, output or scratch_path(spark, "sheets"), lambda path: write_sheet_tables(sheets, path))
    return sheets.select("file", "sheet", "row_id", "column", "value")


def workbook_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the stored workbooks, compared with the last cell snapshot."""
    t = Catalog(spark, root).t
    return compare_with_cells(materialize(decode_workbooks(t.workbook_files), "workbook-cells"), t.sheet_cells)


def training_workbook_refresh(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the training sessions that the stored workbooks hold, and marks what changed since the snapshot."""
    c = Catalog(spark, root)
    cells = materialize(current_cells(decode_workbooks(c.t.workbook_files)), "workbook-cells")
    headers = sheet_headers(cells)
    new = TR.training_session_list(present_cells(cells, headers), headers, c.cfg)
    new = publish_table(new, output or scratch_path(spark, "training-sessions"))
    return TR.compare_training_sessions(new, c.training_sessions)


def training_session_list(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).training_sessions


def training_subject_roster(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).roster


def tracking_sheet_import(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Imports the recording tracking sheet and publishes the manifest with its new recordings appended."""
    c = Catalog(spark, root)
    manifest = c.t.manifest_entries
    imported = materialize(TR.tracking_sheet_import(c.t.sheet_cells, manifest, c.cfg), "tracking")
    publish_table(manifest.unionByName(TR.tracking_manifest_rows(imported, manifest, c.cfg.tracking_manifest)),
                  output or scratch_path(spark, "manifest"))
    return imported


def session_filter(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded ephys sessions of the main project, newest first."""
    c = Catalog(spark, root)
    rows = c.registry.join(c.upload_flags, "session_id", "left")
    out = R.filter_sessions(rows, None, is_ephys=True, project="DynamicRouting", is_uploaded=True)
    return R.order_sessions(out).select("subject", "session_date", "idx", "session_id")


def session_issue_links(spark: SparkSession, root: str) -> DataFrame:
    return R.session_issue_links(Catalog(spark, root).registry)


def session_options(spark: SparkSession, root: str) -> DataFrame:
    return R.session_options(Catalog(spark, root).registry)


def session_invalid_times(spark: SparkSession, root: str) -> DataFrame:
    return R.session_invalid_times(Catalog(spark, root).registry)


def session_lookup(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    req = c.t.probe_targeting.select(F.col("session").alias("request")).distinct()
    return R.lookup_sessions(req, c.registry)


def training_info_attach(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return R.attach_training(c.registry, c.training_sessions, c.templeton)


def project_inference(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).templeton


def session_cloud_paths(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return R.session_cloud_paths(c.registry, c.raw_pick, c.cfg)


def session_key_parse(spark: SparkSession, root: str) -> DataFrame:
    """Session keys of every distinct name, path and id spelled in the catalog tables."""
    c = Catalog(spark, root)
    texts = (c.data_assets.select(F.col("name").alias("input"))
             .unionByName(c.t.manifest_entries.select(F.col("source_path").alias("input")))
             .unionByName(c.t.job_ledger.select(F.col("session_id").alias("input")))
             .unionByName(c.t.probe_targeting.select(F.col("session").alias("input")))
             .where(F.col("input").isNotNull()).distinct())
    return with_session_key(texts, "input").select(
        "input", "subject", "session_date", "acq_time", "idx", "session_id", "reason")


# assets ------------------------------------------------------------------------
def asset_catalog_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the assets keyed by acquisition and, apart, those whose name holds none."""
    c = Catalog(spark, root)
    return publish_checked(materialize(A.asset_catalog(c.keyed, c.acq_index), "assets"), output or scratch_path(spark, "asset-catalog"))


def acquisition_index(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).acq_index


def asset_classes(spark: SparkSession, root: str) -> DataFrame:
    return A.asset_classes(Catalog(spark, root).data_assets)


def asset_locations(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return A.asset_locations(c.data_assets, c.cfg.default_bucket)


def session_asset_matches(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).matches.select("session_id", "acquisition_id", "asset_id", "name", "created")


def raw_asset_pick(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).raw_pick.select("session_id", "asset_id", "name", "created", "root")


def sorted_asset_pick(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).sorted_pick


def surface_channel_asset(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).surface_pick


def process_asset_pick(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).process_picks.select("session_id", "process", "asset_id", "name", "created")


def latest_asset_per_acquisition(spark: SparkSession, root: str) -> DataFrame:
    return A.latest_asset_per_acquisition(Catalog(spark, root).keyed)


def sessions_with_assets(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return A.sessions_with_assets(A.asset_catalog(c.keyed, c.acq_index))


def duplicate_raw_uploads(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_raw_uploads(Catalog(spark, root).indexed)


def orphan_assets(spark: SparkSession, root: str) -> DataFrame:
    return A.orphan_assets(Catalog(spark, root).keyed)


def gamma_lineage_flags(spark: SparkSession, root: str) -> DataFrame:
    return A.gamma_lineage_flags(Catalog(spark, root).keyed)


def contaminated_facemap_outputs(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).contaminated


def unregistered_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions named by catalog assets that the registry does not know."""
    c = Catalog(spark, root)
    swa = A.sessions_with_assets(A.asset_catalog(c.keyed, c.acq_index))
    raw = (c.indexed.groupBy("subject", "session_date", "idx").agg(F.bool_or("is_raw").alias("has_raw")))
    return (swa.join(c.registry.select("subject", "session_date", "idx"), ["subject", "session_date", "idx"],
                     "left_anti")
            .join(raw, ["subject", "session_date", "idx"], "left")
            .select("session_id", "n_assets", F.coalesce(F.col("has_raw"), F.lit(False)).alias("has_raw")))


# files ---------------------------------------------------------------------------
def object_inventory_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the object inventory: every path once, with its storage root and its depth below it."""
    inventory = object_inventory(Catalog(spark, root).t.object_listing).select(*INVENTORY_COLUMNS)
    return publish_table(inventory, output or scratch_path(spark, "inventory"))


def raw_file_listing(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).raw_listing.select("session_id", "path", "depth", "is_dir", "reason")


def session_file_roles(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).file_roles


def result_file_listing(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    picks = (c.sorted_pick.select("session_id", F.lit("sorted").alias("process"), "asset_id")
             .unionByName(c.process_picks.where(F.col("process").isin(
                 "dlc_eye", "dlc_side", "dlc_face", "facemap", "LFP_Subsampled"))
                 .select("session_id", "process", "asset_id")))
    return FL.result_file_listing(picks, c.keyed, c.inventory)


def pose_prediction_files(spark: SparkSession, root: str, require_lineage: bool = False) -> DataFrame:
    c = Catalog(spark, root)
    lp = c.process_picks.where(F.col("process") == "LPFaceParts").select("session_id", "asset_id")
    gamma = A.gamma_lineage_flags(c.keyed) if require_lineage else None
    return FL.pose_prediction_files(lp, c.keyed, c.registry, c.inventory, gamma_flags=gamma)


def recording_dirs(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return FL.recording_dirs(c.raw_listing, c.inventory)


def annotation_files(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return FL.annotation_files(c.registry, c.inventory, c.cfg)


def stimulus_files(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return FL.stimulus_files(c.inventory, c.cfg)


def subject_folders(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return FL.subject_folders(c.inventory, c.cfg)


def sessions_from_listing(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return FL.sessions_from_listing(FL.subject_folders(c.inventory, c.cfg), c.inventory)
