"""Per-session processing flags and the session status table.

Every flag is a conditional aggregate or a left join on the session key, so
all sessions are evaluated at once and a session with missing assets or
listings simply gets false or '' instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS_COLUMNS = ["date", "session_id", "raw_asset_id", "surface_channels_asset_id", "is_uploaded", "is_sorted",
                  "is_surface_channels_sorted", "is_annotated", "is_dlc_eye", "is_facemap", "is_gamma_encoding",
                  "is_LPFaceParts", "is_session_json", "is_rig_json"]


def _false(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def upload_flags(sessions: DataFrame, raw_pick: DataFrame, listing: DataFrame, below: DataFrame) -> DataFrame:
    """``is_uploaded``, ``is_session_json`` and ``is_rig_json`` for every session, never null.

    Uploaded: the raw root resolves and, for ephys sessions, holds a direct
    child whose name starts with ``ecephys``. The metadata flags look at the
    session's raw file listing and do not depend on the upload flag.
    ``below`` holds the objects under each raw root (``root, path, parent,
    name, ...``), so the direct children need no second listing scan.
    """
    roots = raw_pick.where(F.col("root").isNotNull()).select("session_id", "root")
    eph_children = (below.where(F.col("name").startswith("ecephys") & (F.col("parent") == F.col("root")))
                    .select("root").distinct())
    has_eph = roots.join(eph_children, "root", "left_semi").select("session_id", F.lit(True).alias("has_eph"))
    meta = (listing.where(F.col("path").isNotNull()).groupBy("session_id").agg(
        F.bool_or(F.col("name").isin("session.json", "acquisition.json")).alias("is_session_json"),
        F.bool_or(F.col("name").isin("rig.json", "instrument.json")).alias("is_rig_json")))
    j = (sessions.select("session_id", "is_ephys")
         .join(roots, "session_id", "left").join(has_eph, "session_id", "left").join(meta, "session_id", "left"))
    uploaded = F.col("root").isNotNull() & (~_false(F.col("is_ephys")) | _false(F.col("has_eph")))
    return j.select("session_id", uploaded.alias("is_uploaded"), _false(F.col("is_session_json")).alias("is_session_json"),
                    _false(F.col("is_rig_json")).alias("is_rig_json"))


def video_flags(sessions: DataFrame, process_picks: DataFrame, contaminated: DataFrame) -> DataFrame:
    """Whether each session has video, and which video-derived outputs exist."""
    has = process_picks.groupBy("session_id").agg(
        *[F.bool_or(F.col("process") == p).alias(f"has_{p}")
          for p in ("dlc_eye", "dlc_side", "dlc_face", "facemap", "GammaEncoding", "LPFaceParts")])
    void = contaminated.where("is_void").select("session_id", F.lit(True).alias("void"))
    opt = F.expr("try_variant_get(try_parse_json(session_kwargs), '$.is_video', 'boolean')")
    j = (sessions.select("session_id", "is_ephys", "is_sync", opt.alias("opt_video"))
         .join(has, "session_id", "left").join(void, "session_id", "left"))
    is_video = F.when(~_false(F.col("is_sync")), F.lit(False)).otherwise(
        F.coalesce(F.col("opt_video"), _false(F.col("is_ephys"))))
    j = j.withColumn("is_video", is_video)
    v = F.col("is_video")
    gamma = v & _false(F.col("has_GammaEncoding"))
    return j.select(
        "session_id", "is_video",
        (v & _false(F.col("has_dlc_eye"))).alias("is_dlc_eye"),
        (v & _false(F.col("has_dlc_side"))).alias("is_dlc_side"),
        (v & _false(F.col("has_dlc_face"))).alias("is_dlc_face"),
        (v & _false(F.col("has_facemap")) & ~_false(F.col("void"))).alias("is_facemap"),
        gamma.alias("is_gamma_encoding"),
        (gamma & _false(F.col("has_LPFaceParts"))).alias("is_LPFaceParts"),
    )


def ephys_flags(sessions: DataFrame, sorted_pick: DataFrame, surface_pick: DataFrame, indexed: DataFrame,
                acq_index: DataFrame, annotations: DataFrame) -> DataFrame:
    """Spike sorting, surface channel recording and sorting, and annotation flags per session."""
    surf_sorted = (indexed.where(F.col("idx") == 1)
                   .groupBy("subject", "session_date")
                   .agg(F.bool_or(F.col("name").contains("sorted") & (F.col("files") > 6)).alias("surf_sorted")))
    first_acq = acq_index.where(F.col("idx") == 0).select("subject", "session_date", "acquisition_id")
    annotated = (first_acq.join(annotations.select("acquisition_id").distinct(), "acquisition_id", "left_semi")
                 .select("subject", "session_date", F.lit(True).alias("annotated")))
    has_key = F.array_contains(F.json_object_keys("session_kwargs"), "probe_letters_with_surface_channel_recording")
    j = (sessions.select("session_id", "subject", "session_date", "is_ephys", _false(has_key).alias("opt_surface"))
         .join(sorted_pick.select("session_id", F.lit(True).alias("has_sorted")), "session_id", "left")
         .join(surface_pick.select("session_id", F.lit(True).alias("has_surface")), "session_id", "left")
         .join(surf_sorted, ["subject", "session_date"], "left")
         .join(annotated, ["subject", "session_date"], "left"))
    eph = _false(F.col("is_ephys"))
    surface = eph & (F.col("opt_surface") | _false(F.col("has_surface")))
    return j.select(
        "session_id",
        (eph & _false(F.col("has_sorted"))).alias("is_sorted"),
        surface.alias("is_surface_channels"),
        F.when(surface, _false(F.col("surf_sorted"))).alias("is_surface_channels_sorted"),
        _false(F.col("annotated")).alias("is_annotated"),
    )


def session_status(sessions: DataFrame, acq_index: DataFrame, raw_pick: DataFrame, surface_pick: DataFrame,
                   uploads: DataFrame, videos: DataFrame, ephys: DataFrame) -> DataFrame:
    """One row per ephys session: acquisition id, raw and surface asset ids and 0/1 flags.

    The session's ``subject`` and ``session_date`` follow the status columns,
    so that incremental refreshes can replace whole recording days, then its
    id in the registry (``registered_id``).
    """
    acq = acq_index.select("subject", "session_date", "idx", F.col("acquisition_id"))
    s = sessions.where("is_ephys").select(F.col("session_id").alias("sid"), "subject", "session_date", "idx")
    j = (s.join(acq, ["subject", "session_date", "idx"], "left")
         .join(raw_pick.select(F.col("session_id").alias("sid"), F.col("asset_id").alias("raw_id")), "sid", "left")
         .join(surface_pick.select(F.col("session_id").alias("sid"), F.col("asset_id").alias("surf_id")), "sid", "left")
         .join(uploads.withColumnRenamed("session_id", "sid"), "sid", "left")
         .join(videos.withColumnRenamed("session_id", "sid"), "sid", "left")
         .join(ephys.withColumnRenamed("session_id", "sid"), "sid", "left"))
    placeholder = F.concat(F.lit("ecephys_"), F.lpad(F.col("subject").cast("string"), 6, "0"), F.lit("_"),
                           F.date_format("session_date", "yyyy-MM-dd"), F.lit("_??-??-??"))

    def flag(name: str) -> Column:
        return _false(F.col(name)).cast("int").alias(name)

    return j.select(
        F.col("session_date").alias("date"),
        F.coalesce(F.col("acquisition_id"), placeholder).alias("session_id"),
        F.coalesce(F.col("raw_id"), F.lit("")).alias("raw_asset_id"),
        F.coalesce(F.col("surf_id"), F.lit("")).alias("surface_channels_asset_id"),
        flag("is_uploaded"), flag("is_sorted"),
        F.col("is_surface_channels_sorted").cast("int").alias("is_surface_channels_sorted"),
        flag("is_annotated"), flag("is_dlc_eye"), flag("is_facemap"), flag("is_gamma_encoding"),
        flag("is_LPFaceParts"), flag("is_session_json"), flag("is_rig_json"),
        F.col("subject"), F.col("session_date"), F.col("sid").alias("registered_id"),
    )


def status_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row per session and status column whose value differs between two status tables of one registry.

    Values are given as text; null equals null only.
    """
    side = lambda status, name: status.select(
        F.col("registered_id").alias("session_id"), F.struct(*STATUS_COLUMNS).alias(name))
    values = F.explode(F.array(*[F.struct(
        F.lit(c).alias("field"), F.col(f"old.{c}").cast("string").alias("old_value"),
        F.col(f"new.{c}").cast("string").alias("new_value")) for c in STATUS_COLUMNS]))
    return side(new, "new").join(side(old, "old"), "session_id").select("session_id", values.alias("v")).select(
        "session_id", "v.*").where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def order_status(status: DataFrame) -> DataFrame:
    """Newest date first, then by acquisition id, as the status table is written."""
    return status.orderBy(F.col("date").desc(), F.col("session_id")).select(*STATUS_COLUMNS)


def write_status(status: DataFrame, path: str) -> None:
    """Replaces the status table as a whole, rows newest date first."""
    order_status(status).write.mode("overwrite").parquet(path)
