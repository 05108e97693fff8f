"""Exports of sessions as NWB files: which are missing or older than what they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.config import DEFAULT_CONFIG, CatalogConfig
from labcat.functions.times import epoch_to_utc
from labcat.operators.components import version_order


def current_exports(objects: DataFrame, cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each session's export of the newest version: session_id, ``export_path`` and ``exported_at``."""
    pattern = "^" + cfg.nwb_root.replace(".", r"\.") + r"/([^/]+)/([^/]+)\.nwb(\.zarr)?$"
    path = F.col("path")
    found = objects.where(path.startswith(cfg.nwb_root + "/") & path.rlike(pattern)).select(
        F.regexp_extract(path, pattern, 2).alias("session_id"), F.regexp_extract(path, pattern, 1).alias("version"),
        "path", "modified")
    newest = F.max_by(F.struct("path", "modified"), F.struct(version_order(F.col("version")), "modified", "path"))
    return found.groupBy("session_id").agg(newest.alias("newest")).select(
        "session_id", F.col("newest.path").alias("export_path"), F.col("newest.modified").alias("exported_at"))


def stale_exports(requests: DataFrame, assets: DataFrame, annotated: DataFrame, exports: DataFrame) -> DataFrame:
    """Requested sessions without an export, or with one older than an input.

    ``requests`` (session_id, asset_id) lists the assets that an export is
    made from, ``assets`` their creation in epoch seconds, and ``annotated``
    (session_id, annotated_at) the probe annotations. Equal times are not
    later.
    """
    made = requests.join(assets.select("asset_id", "created"), "asset_id", "left").groupBy("session_id").agg(
        epoch_to_utc(F.max("created")).alias("newest_asset"))
    marked = annotated.groupBy("session_id").agg(F.max("annotated_at").alias("newest_annotation"))
    reason = (F.when(F.col("export_path").isNull(), "missing")
              .when(F.col("newest_asset") > F.col("exported_at"), "newer_asset")
              .when(F.col("newest_annotation") > F.col("exported_at"), "newer_annotation"))
    return made.join(marked, "session_id", "left").join(exports, "session_id", "left").select(
        "session_id", reason.alias("reason"), "export_path", "exported_at",
        F.greatest("newest_asset", "newest_annotation").alias("newest_input_at")).where("reason is not null")
