"""Shared intermediate tables of one snapshot, built lazily and at most once per job.

Many jobs need the same derived tables (the registry, the keyed assets, the
acquisition numbering, the picks). Building them through one context keeps
the plans identical, so Spark can reuse exchanges between branches instead
of recomputing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.config import DEFAULT_CONFIG, CatalogConfig
from labcat.operators import assets as A
from labcat.operators import files as FL
from labcat.operators import registry as R
from labcat.operators import status as ST
from labcat.operators import training as TR
from labcat.sources.manifest import manifest_ingest
from labcat.sources.objects import annotate_objects
from labcat.sources.sheets import normalize_sheets, present_cells, sheet_headers
from labcat.session import write_and_read
from labcat.sources.tables import Tables


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes a shared intermediate table to the checkpoint folder and reads it back.

    The written table cuts the lineage: later stages scan a small Parquet
    leaf instead of re-planning (and, after a lost executor, re-running) the
    whole upstream plan, and the scan still gets column pruning and filter
    pushdown.
    """
    return write_and_read(df, name)


class Catalog:
    def __init__(self, spark: SparkSession, root: str, cfg: CatalogConfig = DEFAULT_CONFIG,
                 data_assets: DataFrame | None = None, session_days: DataFrame | None = None,
                 registry: DataFrame | None = None, tables: Tables | None = None):
        self.spark = spark
        self.root = root
        self.cfg = cfg
        self.t = tables or Tables(spark, root)
        self._assets_override = data_assets
        self._session_days = session_days
        self._registry = registry

    # inputs -----------------------------------------------------------------
    @property
    def data_assets(self) -> DataFrame:
        return self._assets_override if self._assets_override is not None else self.t.data_assets

    # registry ---------------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        return manifest_ingest(self.t.manifest_entries)

    @cached_property
    def normalized_sheets(self) -> DataFrame:
        return normalize_sheets(self.t.sheet_cells)

    @cached_property
    def sheet_headers(self) -> DataFrame:
        return sheet_headers(self.t.sheet_cells)

    @cached_property
    def present_cells(self) -> DataFrame:
        return present_cells(self.t.sheet_cells, self.sheet_headers)

    @cached_property
    def training_sessions(self) -> DataFrame:
        return TR.training_session_list(self.present_cells, self.sheet_headers, self.cfg)

    @cached_property
    def roster(self) -> DataFrame:
        return TR.training_subject_roster(self.present_cells, self.cfg)

    @cached_property
    def registry(self) -> DataFrame:
        if self._registry is not None and self._session_days is None:
            return self._registry
        reg = (self._registry if self._registry is not None
               else R.session_registry(self.manifest, self.training_sessions, self.cfg))
        if self._session_days is not None:
            reg = reg.join(self._session_days.select("subject", "session_date"), ["subject", "session_date"],
                           "left_semi")
        return materialize(reg, "registry")

    # assets -----------------------------------------------------------------
    @cached_property
    def keyed(self) -> DataFrame:
        return materialize(A.keyed_assets(self.data_assets, self.cfg), "keyed")

    @cached_property
    def acq_index(self) -> DataFrame:
        return materialize(A.acquisition_index(self.keyed), "acq_index")

    @cached_property
    def indexed(self) -> DataFrame:
        return A.indexed_assets(self.keyed, self.acq_index)

    @cached_property
    def matches(self) -> DataFrame:
        return materialize(A.session_asset_matches(self.registry, self.indexed), "matches")

    @cached_property
    def raw_pick(self) -> DataFrame:
        return A.raw_asset_pick(self.matches)

    @cached_property
    def sorted_pick(self) -> DataFrame:
        return A.sorted_asset_pick(self.matches, self.cfg.sorter)

    @cached_property
    def surface_pick(self) -> DataFrame:
        return A.surface_channel_asset(self.registry, A.surface_asset_by_day(self.indexed))

    @cached_property
    def process_picks(self) -> DataFrame:
        return A.process_asset_pick(self.matches, self.cfg.processes)

    @cached_property
    def session_acquisitions(self) -> DataFrame:
        """Each registry session's own acquisition (subject, date, start time)."""
        return (self.registry.select("session_id", "subject", "session_date", "idx")
                .join(self.acq_index.select("subject", "session_date", "idx", "acq_time", "acquisition_id"),
                      ["subject", "session_date", "idx"], "inner"))

    @cached_property
    def contaminated(self) -> DataFrame:
        return A.contaminated_facemap_outputs(self.process_picks, self.keyed, self.session_acquisitions)

    # files ------------------------------------------------------------------
    @cached_property
    def inventory(self) -> DataFrame:
        return annotate_objects(self.t.object_listing)

    @cached_property
    def raw_below(self) -> DataFrame:
        return FL.raw_objects_below(self.raw_pick, self.inventory)

    @cached_property
    def raw_listing(self) -> DataFrame:
        return materialize(FL.raw_file_listing(self.raw_pick, self.inventory, self.raw_below), "raw_listing")

    @cached_property
    def file_roles(self) -> DataFrame:
        return FL.file_roles(self.raw_listing)

    # flags ------------------------------------------------------------------
    @cached_property
    def upload_flags(self) -> DataFrame:
        return ST.upload_flags(self.registry, self.raw_pick, self.raw_listing, self.raw_below)

    @cached_property
    def video_flags(self) -> DataFrame:
        return ST.video_flags(self.registry, self.process_picks, self.contaminated)

    @cached_property
    def ephys_flags(self) -> DataFrame:
        return ST.ephys_flags(self.registry, self.sorted_pick, self.surface_pick, self.indexed, self.acq_index,
                              self.t.annotations)

    @cached_property
    def status(self) -> DataFrame:
        return ST.session_status(self.registry, self.acq_index, self.raw_pick, self.surface_pick,
                                 self.upload_flags, self.video_flags, self.ephys_flags)

    @cached_property
    def uploaded_ephys(self) -> DataFrame:
        """Registry sessions that are ephys and uploaded."""
        return (self.registry.where("is_ephys")
                .join(self.upload_flags.where("is_uploaded").select("session_id"), "session_id", "left_semi"))

    @cached_property
    def templeton(self) -> DataFrame:
        return R.infer_project(self.registry, self.roster)

    def with_lit(self, df: DataFrame, **cols) -> DataFrame:
        return df.select("*", *[F.lit(v).alias(k) for k, v in cols.items()])
