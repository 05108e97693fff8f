"""The session registry and the per-session views built on it.

The registry merges keyed manifest entries with sessions known only from the
training sheets: one row per ``(subject, session_date, idx)``. The first
manifest entry of a key wins whole, and any manifest entry beats a training
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcat.config import DEFAULT_CONFIG, CatalogConfig
from labcat.functions.keys import print_session_id, with_session_key
from labcat.functions.options import json_object

KEY = ["subject", "session_date", "idx"]

REGISTRY_COLUMNS = ["subject", "session_date", "idx", "session_id", "project", "is_ephys", "is_sync",
                    "source_path", "experiment_day", "session_kwargs", "notes", "issues", "source"]


def experiment_day(ingested: DataFrame) -> DataFrame:
    """Adds ``experiment_day`` to keyed manifest entries.

    The explicit ``day`` when set, else 1 plus the number of keyed entries of
    the same type, project and subject with an earlier date (repeats count).
    The count runs over distinct dates per subject, so a subject with very
    many entries never sends all its rows through one window.
    """
    keyed = ingested.where(F.col("reason").isNull())
    grp = ["session_type", "project", "subject"]
    per_date = keyed.groupBy(*grp, "session_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*grp).orderBy("session_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_date.withColumn("earlier", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")
    return (keyed.join(earlier, grp + ["session_date"], "left")
            .withColumn("experiment_day", F.coalesce(F.col("day"), (F.col("earlier") + 1)).cast("int"))
            .drop("earlier"))


def session_registry(ingested: DataFrame, training_sessions: DataFrame,
                     cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per session key from the manifest and the training sheets."""
    entries = experiment_day(ingested)
    cols = ["session_id", "project", "is_ephys", "is_sync", "source_path", "experiment_day",
            "session_kwargs", "notes", "issues"]
    manifest = (entries.groupBy(*KEY)
                .agg(F.min_by(F.struct(*cols), F.col("entry_pos")).alias("e"))
                .select(*KEY, "e.*", F.lit("manifest").alias("source")))
    training = (training_sessions.select("subject", "session_date").distinct()
                .withColumn("idx", F.lit(0))
                .join(manifest.select(*KEY), KEY, "left_anti")
                .select(*KEY,
                        print_session_id(F.col("subject"), F.col("session_date"), F.col("idx")).alias("session_id"),
                        F.lit(cfg.default_project).alias("project"), F.lit(False).alias("is_ephys"),
                        F.lit(False).alias("is_sync"),
                        F.concat(F.lit(cfg.behavior_repo + "/"), F.col("subject").cast("string")).alias("source_path"),
                        F.lit(None).cast("int").alias("experiment_day"),
                        F.lit(None).cast("string").alias("session_kwargs"),
                        F.lit(None).cast("string").alias("notes"),
                        F.array().cast("array<string>").alias("issues"),
                        F.lit("training").alias("source")))
    return manifest.unionByName(training).select(*REGISTRY_COLUMNS)


def filter_sessions(sessions: DataFrame, cohort: DataFrame | None = None, **equals) -> DataFrame:
    """Sessions whose named columns all equal the given values (null-safe), optionally within a cohort."""
    out = sessions
    for name, value in equals.items():
        out = out.where(F.col(name).eqNullSafe(F.lit(value)))
    if cohort is not None:
        out = out.join(cohort.select("subject").distinct(), "subject", "left_semi")
    return out


def order_sessions(sessions: DataFrame, newest_first: bool = True) -> DataFrame:
    """Sessions by date (newest first for listings), ties broken on the session id."""
    d = F.col("session_date").desc() if newest_first else F.col("session_date").asc()
    return sessions.orderBy(d, F.col("session_id"))


def session_issue_links(sessions: DataFrame) -> DataFrame:
    return (sessions.where(F.size("issues") > 0)
            .select("session_id", F.posexplode("issues").alias("pos", "link"))
            .select("session_id", F.col("pos").cast("int"), "link"))


def session_options(sessions: DataFrame) -> DataFrame:
    """One row per top-level option key of each session, value as JSON text; every session appears.

    Options that are null, empty, not an object or not valid JSON give one row
    with null option and value. A key written twice keeps its last value.
    """
    opts = json_object(F.col("session_kwargs"))
    df = sessions.select("session_id", F.posexplode_outer(opts).alias("pos", "option", "v"))
    return (df.groupBy("session_id", "option")
            .agg(F.max_by(F.to_json("v"), "pos").alias("value"))
            .select("session_id", "option", "value"))


def session_invalid_times(sessions: DataFrame) -> DataFrame:
    schema = "array<struct<start_time:double,stop_time:double,reason:string>>"
    items = F.expr(f"try_variant_get(try_parse_json(session_kwargs), '$.invalid_times', '{schema}')")
    return (sessions.select("session_id", items.alias("items"))
            .where(F.col("items").isNotNull())
            .select("session_id", F.posexplode("items").alias("pos", "it"))
            .select("session_id", F.col("pos").cast("int"), "it.start_time", "it.stop_time", "it.reason"))


def lookup_sessions(requests: DataFrame, sessions: DataFrame, col: str = "request") -> DataFrame:
    """Resolves ids in any spelling to registry rows; unknown ids are reported as not found."""
    req = with_session_key(requests.select(col), col, prefix="k_").select(
        col, F.col("k_subject").alias("subject"), F.col("k_session_date").alias("session_date"),
        F.col("k_idx").alias("idx"))
    reg = sessions.select(*KEY, "session_id", "project", "is_ephys", "experiment_day", "issues")
    j = req.join(reg, KEY, "left")
    return j.select(col, F.col("session_id").isNotNull().alias("found"), "session_id", "project", "is_ephys",
                    "experiment_day", F.coalesce(F.col("issues"), F.array().cast("array<string>")).alias("issues"))


def infer_project(sessions: DataFrame, roster: DataFrame) -> DataFrame:
    """Whether each session belongs to the pilot project rather than the main one."""
    p = F.lower(F.col("project"))
    known = roster.select("subject").distinct().withColumn("in_roster", F.lit(True))
    j = sessions.select("session_id", "subject", "project").join(known, "subject", "left")
    return j.select("session_id", F.when(p.contains("templeton"), F.lit(True))
                    .when(p.contains("dynamicrouting"), F.lit(False))
                    .otherwise(F.col("in_roster").isNull()).alias("is_templeton"))


def attach_training(sessions: DataFrame, training_sessions: DataFrame, templeton: DataFrame) -> DataFrame:
    """Rig, task version and training day from the same day's first training row."""
    first = (training_sessions.groupBy("subject", "session_date")
             .agg(F.min_by(F.struct("row_id", "rig_name", "task_version"), F.struct("row_id", "file")).alias("t")))
    j = (sessions.select("session_id", "subject", "session_date")
         .join(first, ["subject", "session_date"], "left")
         .join(templeton, "session_id", "left"))
    dflt = lambda c: F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)
    return j.select("session_id", dflt(F.col("t.rig_name")).alias("rig"),
                    dflt(F.col("t.task_version")).alias("task_version"),
                    F.when(~F.coalesce(F.col("is_templeton"), F.lit(False)), F.col("t.row_id"))
                    .cast("int").alias("behavior_day"))


def session_cloud_paths(sessions: DataFrame, raw_pick: DataFrame, cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """The raw asset's root, else the local path rebased onto the mirror, else null."""
    j = sessions.select("session_id", "source_path").join(raw_pick.select("session_id", "root"), "session_id", "left")
    n = len(cfg.local_root)
    rebased = F.when(F.col("source_path").startswith(cfg.local_root) & (F.length("source_path") > n),
                     F.concat(F.lit(cfg.mirror_root), F.substring(F.col("source_path"), n + 1, 1 << 30)))
    return j.select("session_id", F.coalesce(F.col("root"), rebased).alias("cloud_path"))
