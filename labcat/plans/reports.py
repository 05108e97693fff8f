"""Jobs over probe plans, declared experiment tables, component caches, lineage and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.operators import assets as A
from labcat.operators import components as CO
from labcat.operators import jobs as J
from labcat.operators import lineage as L
from labcat.operators import reclaim as RE
from labcat.operators import records as RC
from labcat.operators import registry as R
from labcat.operators import reports as RP
from labcat.operators import status as ST
from labcat.operators import targeting as TG
from labcat.operators import training as TR
from labcat.plans.context import Catalog, materialize
from labcat.session import scratch_path
from labcat.sources import exports as EX
from labcat.sources.published import publish, publish_table

CACHE_VERSION = "0.0.210"


def probe_insertions(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return TG.probe_insertions(c.registry, c.t.probe_targeting, c.cfg)


def subject_ages(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return RC.subject_ages(c.registry, c.acq_index, c.roster)


def epoch_durations(spark: SparkSession, root: str) -> DataFrame:
    return RC.epoch_durations(Catalog(spark, root).t.session_epochs)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return RC.epoch_constraint_violations(c.t.session_epochs, c.registry)


def component_paths(spark: SparkSession, root: str, version: str = CACHE_VERSION) -> DataFrame:
    c = Catalog(spark, root)
    req = CO.component_requests(spark, c.registry.where("is_ephys"), version, c.cfg)
    return CO.resolve_component_paths(req, c.cfg)


def latest_component_version(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return CO.latest_component_version(CO.cached_component_files(c.inventory, c.cfg))


def component_consolidation_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per cache version and component: session files to consolidate, their bytes and any existing copy."""
    c = Catalog(spark, root)
    return CO.consolidation_plan(CO.cached_component_files(c.inventory, c.cfg))


def asset_lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    return L.lineage_closure(Catalog(spark, root).data_assets)


def storage_by_asset_kind(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return RP.storage_by_asset_kind(c.keyed, c.inventory)


def processing_progress_by_month(spark: SparkSession, root: str) -> DataFrame:
    return RP.processing_progress_by_month(Catalog(spark, root).status)


def annotation_backlog(spark: SparkSession, root: str) -> DataFrame:
    return RP.annotation_backlog(Catalog(spark, root).status)


def subject_training_summary(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return RP.subject_training_summary(c.training_sessions, c.registry)


def sorting_probe_coverage(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return RP.sorting_probe_coverage(J.ledger_ingest(c.t.job_ledger), J.skipped_probes(c.t.job_logs),
                                     TG.probe_insertions(c.registry, c.t.probe_targeting, c.cfg))


def manifest_export_json(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes one JSON document for each manifest file; returns its sections."""
    sections = materialize(EX.manifest_documents(Catalog(spark, root).t.manifest_entries), "manifest-sections")
    publish(spark, output or scratch_path(spark, "manifest-documents"), lambda path: EX.write_manifest_documents(sections, path))
    return sections.drop("first_pos")


def ledger_export_json(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes one JSON file for each processing queue; returns the documents."""
    documents = materialize(EX.ledger_documents(Catalog(spark, root).t.job_ledger), "queue-documents")
    publish(spark, output or scratch_path(spark, "queue-documents"), lambda path: EX.write_ledger_documents(documents, path))
    return documents


def asset_orphan_results(spark: SparkSession, root: str) -> DataFrame:
    """Derived assets that lead back to no raw asset of the catalog."""
    assets = Catalog(spark, root).data_assets
    return L.orphan_results(A.asset_classes(assets), assets, L.lineage_closure(assets))


def outdated_results(spark: SparkSession, root: str) -> DataFrame:
    """Chosen outputs that were computed from a superseded raw upload."""
    c = Catalog(spark, root)
    outputs = c.process_picks.select("session_id", "process", "asset_id").union(
        c.sorted_pick.select("session_id", F.lit("sorting"), "asset_id"))
    return L.outdated_results(outputs, c.matches, c.raw_pick, L.lineage_closure(c.data_assets))


def session_processing_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long each process takes to produce a session's first output after upload, by month."""
    c = Catalog(spark, root)
    ephys = c.matches.join(c.registry.where("is_ephys").select("session_id"), "session_id", "left_semi")
    return RP.processing_latency(ephys, c.t.process_catalog)


def experiment_schema_check(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Checks the experiment tables against their declared rules and publishes the rows that break one."""
    c = Catalog(spark, root)
    tables = {"subjects": c.roster, "sessions": c.registry, "data_assets": c.data_assets, "epochs": c.t.session_epochs,
              "electrode_groups": c.t.electrode_groups, "electrodes": c.t.electrodes}
    counted = RC.count_rule_values(tables, RC.EXPERIMENT_RULES, RC.EXPERIMENT_KEYS)
    broken = publish_table(RC.broken_rows(counted, RC.EXPERIMENT_RULES, RC.EXPERIMENT_KEYS),
                           output or scratch_path(spark, "broken-rules"))
    return RC.rule_summary(counted, broken, RC.EXPERIMENT_RULES)


def training_stage_progress(spark: SparkSession, root: str) -> DataFrame:
    """How many sessions each training stage took a subject, how many it passed and how well it did."""
    c = Catalog(spark, root)
    sessions = TR.training_session_list(c.present_cells, c.sheet_headers, c.cfg, ("pass", "dprime_same_modality"))
    return TR.stage_progress(sessions)


def probe_status_table(spark: SparkSession, root: str) -> DataFrame:
    """The processing status of every ephys session's probes."""
    c = Catalog(spark, root)
    folders = c.sorted_pick.select("session_id", "asset_id").join(c.keyed.select("asset_id", "result_root"), "asset_id").select(
        "session_id", F.concat("result_root", F.lit("/postprocessed")).alias("parent"))
    outputs = c.t.object_listing.where(F.col("parent").endswith("/postprocessed") & F.col("name").contains("-AP"))
    first = c.acq_index.where("idx = 0").select("subject", "session_date", "acquisition_id")
    annotated = (c.registry.select("session_id", "subject", "session_date").join(first, ["subject", "session_date"])
                 .join(c.t.annotations, "acquisition_id").select("session_id", "probe"))
    return TG.probe_status(c.registry, TG.probe_insertions(c.registry, c.t.probe_targeting, c.cfg),
                           R.session_options(c.registry), c.raw_listing, folders.join(outputs, "parent"), annotated)


def session_status_changes(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """What changed in the status table since a UTC moment, for better or worse."""
    now = Catalog(spark, root)
    then = Catalog(spark, root, registry=now.registry, tables=now.t.until(since))
    return ST.status_changes(now.status, then.status)


def storage_reclaim_plan(spark: SparkSession, root: str) -> DataFrame:
    """Superseded assets that can be deleted, and the bytes that this frees."""
    c = Catalog(spark, root)
    columns = ["session_id", "kind", "asset_id", "created"]
    together = lambda raw, sorting, process: (
        raw.withColumn("kind", F.lit("raw")).select(*columns).union(sorting.withColumn("kind", F.lit("sorting")).select(*columns))
        .union(process.withColumnRenamed("process", "kind").select(*columns)))
    candidates = together(c.matches.where("is_raw"), A.sorting_candidates(c.matches, c.cfg.sorter),
                          A.process_candidates(c.matches, c.cfg.processes))
    picks = materialize(together(c.raw_pick, c.sorted_pick, c.process_picks), "picks")
    superseded = materialize(RE.superseded_assets(candidates, picks, c.surface_pick, L.lineage_closure(c.data_assets)), "superseded")
    roots = c.keyed.select("asset_id", F.when(F.col("is_raw"), F.col("source_root")).otherwise(F.col("result_root")).alias("root"))
    return RE.freed_bytes(superseded, roots, c.inventory)


def session_info_table(spark: SparkSession, root: str, **equals) -> DataFrame:
    """Every registry session with its attributes, flags, training info and cloud location.

    Keyword arguments keep the sessions whose named columns equal the given
    values; None keeps nulls.
    """
    c = Catalog(spark, root)
    surface = c.surface_pick.select("session_id", F.col("surface_channels_id").alias("surface_id"))
    wide = c.registry
    for part in (c.templeton, R.session_cloud_paths(c.registry, c.raw_pick, c.cfg),
                 R.attach_training(c.registry, c.training_sessions, c.templeton), c.upload_flags, c.video_flags,
                 c.ephys_flags, surface):
        wide = wide.join(part, "session_id", "left")
    wide = wide.withColumn("surface_channels_id", F.when(F.col("is_surface_channels"), F.col("surface_id")))
    return R.order_sessions(R.filter_sessions(wide.select(*SESSION_INFO), **equals))


SESSION_INFO = [
    "subject", "session_date", "idx", "session_id", "project", "is_templeton", "is_ephys", "is_sync", "experiment_day",
    "source_path", "cloud_path", "rig", "task_version", "behavior_day", "is_uploaded", "is_session_json", "is_rig_json",
    "is_video", "is_dlc_eye", "is_dlc_side", "is_dlc_face", "is_facemap", "is_gamma_encoding", "is_LPFaceParts",
    "is_sorted", "is_surface_channels", "is_surface_channels_sorted", "surface_channels_id", "is_annotated",
    "session_kwargs", "notes", "issues"]
