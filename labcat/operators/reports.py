"""Summary reports over the status table, the training sheets, the catalog and the queues."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.functions.times import epoch_to_utc
from labcat.functions.paths import key_segments
from labcat.operators.files import objects_below

LETTERS = ["A", "B", "C", "D", "E", "F"]


def processing_progress_by_month(status: DataFrame) -> DataFrame:
    s = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint")
    return (status.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"), s("is_uploaded").alias("uploaded"),
                 s("is_sorted").alias("sorted"), s("is_annotated").alias("annotated"),
                 s("is_dlc_eye").alias("dlc_eye"), s("is_facemap").alias("facemap"),
                 s("is_gamma_encoding").alias("gamma_encoding"), s("is_LPFaceParts").alias("lp_face_parts")))


def annotation_backlog(status: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Sorted ephys sessions still lacking annotations, oldest first, with days waited until ``as_of``."""
    return (status.where((F.col("is_sorted") == 1) & (F.col("is_annotated") == 0))
            .select("session_id", "date", F.datediff(F.lit(as_of), F.col("date")).cast("int").alias("days_waiting"))
            .orderBy("date", "session_id"))


def subject_training_summary(training: DataFrame, sessions: DataFrame) -> DataFrame:
    t = training.groupBy("subject").agg(F.count(F.lit(1)).alias("training_sessions"),
                                        F.min("session_date").alias("first_training"),
                                        F.max("session_date").alias("last_training"))
    e = sessions.where("is_ephys").groupBy("subject").agg(F.min("session_date").alias("first_ephys"))
    j = t.join(e, "subject", "full")
    return j.select("subject", F.coalesce(F.col("training_sessions"), F.lit(0)).cast("bigint").alias("training_sessions"),
                    "first_training", "last_training", "first_ephys",
                    F.datediff("first_ephys", "first_training").cast("int").alias("gap_days"))


def sorting_probe_coverage(ingested_ledger: DataFrame, skipped: DataFrame, insertions: DataFrame) -> DataFrame:
    """Inserted probes of each sorted session against the probes its sorting log skipped."""
    latest = (ingested_ledger.where((F.col("process") == "sorting") & F.col("canonical_session_id").isNotNull())
              .groupBy("canonical_session_id").agg(F.max_by(F.col("job.id"), F.col("queue_pos")).alias("job_id"))
              .where(F.col("job_id").isNotNull()))
    j = latest.join(skipped, "job_id", "inner")
    ins = (insertions.where(F.col("hole").isNotNull() & F.col("letter").isNotNull())
           .groupBy("session_id").agg(F.array_join(F.array_sort(F.collect_set("letter")), "").alias("inserted")))
    j = j.join(ins, j.canonical_session_id == ins.session_id, "left").drop("session_id")
    inserted = F.coalesce(F.col("inserted"), F.lit(""))
    letters = F.array(*[F.lit(x) for x in LETTERS])
    not_ins = F.filter(letters, lambda x: F.col("skipped").contains(x) & ~inserted.contains(x))
    srt = F.filter(letters, lambda x: inserted.contains(x) & ~F.col("skipped").contains(x))
    return j.select(F.col("canonical_session_id").alias("session_id"), "job_id", inserted.alias("inserted"),
                    "skipped", F.array_join(not_ins, "").alias("skipped_not_inserted"),
                    F.array_join(srt, "").alias("sorted_probes"))


def storage_by_asset_kind(keyed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stored files and bytes of catalog assets per class and creation year (UTC).

    Files are summed per distinct root first, then joined to the assets, so
    re-uploads sharing a root do not multiply the object scan.
    """
    a = keyed.select("asset_id", "created",
                     F.when(F.col("is_sorted"), F.lit("sorted")).when(F.col("is_raw"), F.lit("raw"))
                     .otherwise(F.lit("other")).alias("class"),
                     F.when(F.col("is_raw"), F.col("source_root")).otherwise(F.col("result_root")).alias("root"))
    files = inventory.where(~F.col("is_dir")).dropDuplicates(["path"])
    by_top = (files.where(F.col("depth") >= 1).groupBy(F.col("root").alias("top"))
              .agg(F.count(F.lit(1)).alias("n_files"), F.sum(F.coalesce(F.col("size"), F.lit(0))).alias("bytes")))
    roots = a.select("root").where(F.col("root").isNotNull()).distinct()
    # Roots of one key segment (the usual '<scheme>://<bucket>/<id>') take per-root totals computed before any
    # join; bucket-level or deeper roots fall back to a path-level join.
    simple = roots.where(~F.col("root").endswith("/") & (key_segments(F.col("root")) == 1))
    per_simple = simple.join(by_top, simple.root == by_top.top, "inner").select("root", "n_files", "bytes")
    other = roots.join(simple, "root", "left_anti")
    deep = (objects_below(other, files, None, strip_trailing=False).dropDuplicates(["root", "path"])
            .groupBy("root").agg(F.count(F.lit(1)).alias("n_files"),
                                 F.sum(F.coalesce(F.col("size"), F.lit(0))).alias("bytes")))
    per_root = per_simple.unionByName(deep)
    j = a.join(per_root, "root", "left")
    return (j.groupBy("class", F.year(epoch_to_utc(F.col("created"))).alias("year"))
            .agg(F.count_distinct("asset_id").alias("n_assets"),
                 F.coalesce(F.sum("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes")))


def processing_latency(matches: DataFrame, processes: DataFrame) -> DataFrame:
    """Days from a session's first raw upload to each process's first later output, by month of upload.

    ``matches`` holds the assets of ephys sessions with their class flags.
    """
    uploads = matches.where("is_raw").groupBy("session_id").agg(F.min("created").alias("uploaded"))
    wanted = uploads.withColumn("process", F.explode(F.lit([row.process for row in processes.select("process").collect()])))
    made = F.when(F.col("process") == "sorting", F.col("is_sorted")).otherwise(F.col("name").contains(F.col("process")))
    first = (wanted.join(matches.select("session_id", "name", "created", "is_sorted"), "session_id")
             .where(made & (F.col("created") >= F.col("uploaded")))
             .groupBy("session_id", "process").agg(F.min("created").alias("finished")))
    days = (F.col("finished") - F.col("uploaded")) / 86400
    month = F.trunc(epoch_to_utc(F.col("uploaded")).cast("date"), "month")
    return (wanted.join(first, ["session_id", "process"], "left").groupBy("process", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("finished").alias("finished"),
                 F.avg(days).alias("mean_days"), F.median(days).alias("median_days")))
