"""Explicit schemas of the catalog tables and a reader that applies them.

Reading with a fixed schema keeps a job's plan independent of whatever a file
happens to contain, and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "manifest_entries": (
        "entry_pos bigint, manifest_file string, session_type string, project string, "
        "source_path string, idx int, day int, ephys_day int, session_kwargs string, "
        "notes string, issues array<string>"
    ),
    "data_assets": (
        "asset_id string, name string, type string, created bigint, mount string, files bigint, "
        "tags array<string>, custom_metadata map<string,string>, "
        "source_bucket struct<origin:string,bucket:string,prefix:string>, "
        "provenance array<string>, sorter string, is_sorting_analyzer boolean, "
        "is_sorting_error boolean"
    ),
    "object_listing": (
        "path string, parent string, name string, is_dir boolean, size bigint, "
        "modified timestamp_ntz"
    ),
    "computations": (
        "job_id string, name string, created bigint, run_time bigint, state string, "
        "end_status string, has_results boolean, result_names array<string>"
    ),
    "job_logs": "job_id string, text string",
    "job_ledger": (
        "process string, session_id string, queue_pos bigint, "
        "job struct<id:string,name:string,created:bigint,run_time:bigint,state:string,"
        "end_status:string,has_results:boolean>"
    ),
    "job_observations": (
        "event_id bigint, observed_at timestamp_ntz, arrived_at timestamp_ntz, job_id string, "
        "name string, created bigint, run_time bigint, state string, end_status string, "
        "has_results boolean, result_names array<string>"
    ),
    "sheet_cells": "file string, sheet string, row_pos int, col_pos int, value string",
    "workbook_files": "path string, file string, content binary",
    "probe_targeting": (
        "row_id bigint, session string, day int, implant string, probe_a string, "
        "probe_b string, probe_c string, probe_d string, probe_e string, probe_f string"
    ),
    "annotations": "acquisition_id string, probe string, annotated_at timestamp_ntz",
    "session_epochs": (
        "session_id string, tags array<string>, start_time double, stop_time double, notes string"
    ),
    "electrode_groups": "session_id string, name string, description string, device bigint, location string",
    "electrodes": (
        "session_id string, group_name string, channel_index bigint, x double, y double, z double, "
        "imp double, location string, filtering string, reference string"
    ),
    "process_catalog": (
        "process string, flag string, needs_video boolean, prerequisite string, input_kind string"
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalog table stored as ``<root>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazily reads the catalog tables of one snapshot folder, each at most once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def until(self, moment: dt.datetime) -> Tables:
        """The tables as they were at a UTC moment: without assets, objects and annotations that came since."""
        stamp = F.lit(f"{moment:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")
        past = Tables(self.spark, self.root)
        past._cache = {
            "data_assets": self.data_assets.where(F.col("created") < int(moment.replace(tzinfo=dt.timezone.utc).timestamp())),
            "object_listing": self.object_listing.where(F.col("modified") < stamp),
            "annotations": self.annotations.where(F.col("annotated_at") < stamp)}
        return past


def scan_assets(spark: SparkSession, root: str, subjects: list[int] | None = None,
                asset_ids: list[str] | None = None) -> DataFrame:
    """The asset catalog snapshot, optionally narrowed to some subjects or asset ids.

    Asset ids are pushed to the Parquet scan as an ``IN`` filter. Subjects are
    matched on the name's leading ``<platform>_<subject>_`` with prefix
    filters, which Parquet can also push down.
    """
    df = read_table(spark, root, "data_assets")
    if asset_ids is not None:
        df = df.where(F.col("asset_id").isin(list(asset_ids)))
    if subjects is not None:
        cond = F.lit(False)
        for s in subjects:
            for platform in ("ecephys", "behavior"):
                cond = cond | F.col("name").startswith(f"{platform}_{int(s):06d}_")
        df = df.where(cond)
    return df
