"""Jobs over recording sites, cached session components and NWB exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labcat.operators import components as CO
from labcat.operators import electrodes as EL
from labcat.operators import nwb as NW
from labcat.operators import queue as Q
from labcat.plans.context import Catalog, materialize
from labcat.session import scratch_path


def _checked(c: Catalog) -> DataFrame:
    return materialize(EL.check_electrodes(c.t.electrodes, c.t.electrode_groups, c.registry), "electrodes")


def electrode_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads the electrode table and sets aside the rows that break a rule; returns all rows with the rule."""
    checked = _checked(Catalog(spark, root))
    EL.write_electrode_tables(checked, scratch_path(spark, "electrode-tables"))
    return checked


def electrode_view(spark: SparkSession, root: str) -> DataFrame:
    """Where every recording site lies and which probe it belongs to."""
    c = Catalog(spark, root)
    return EL.electrode_view(_checked(c).where("reason is null"), c.t.electrode_groups)


def brain_region_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much was recorded, and spike-sorted, in each brain region."""
    c = Catalog(spark, root)
    return EL.region_coverage(_checked(c).where("reason is null"), c.registry, c.ephys_flags.where("is_sorted"))


def component_cache_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Files that the newest cache version lacks, with the older version that has them."""
    c = Catalog(spark, root)
    return CO.cache_gaps(c.registry.where("is_ephys"), c.t.object_listing, c.cfg)


def stale_nwb_exports(spark: SparkSession, root: str) -> DataFrame:
    """Sessions to export again, because their export is missing or older than its inputs."""
    c = Catalog(spark, root)
    requests = Q.nwb_export_requests(c.registry, c.upload_flags, c.ephys_flags, c.raw_pick, c.sorted_pick)
    first = c.acq_index.where("idx = 0").select("subject", "session_date", "acquisition_id")
    annotated = (c.registry.select("session_id", "subject", "session_date").join(first, ["subject", "session_date"])
                 .join(c.t.annotations, "acquisition_id").select("session_id", "annotated_at"))
    return NW.stale_exports(requests, c.keyed, annotated, NW.current_exports(c.t.object_listing, c.cfg))
