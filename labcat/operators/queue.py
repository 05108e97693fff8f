"""Processing queues: what is missing, what to (re)run, what to publish.

A queue (ledger) holds one row per process and session in queue order; a
null job means queued. These operators make the scheduling decisions as
table joins over all sessions and processes at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.config import DEFAULT_CONFIG, CatalogConfig
from labcat.functions.keys import print_session_id
from labcat.functions.numbering import sequential_positions
from labcat.functions.times import epoch_to_utc


def _epoch(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp())


def process_outputs(process_picks: DataFrame, sorted_pick: DataFrame) -> DataFrame:
    """``(session_id, process)`` pairs whose output exists; sorting output is the sorted pick."""
    return (process_picks.select("session_id", "process")
            .unionByName(sorted_pick.select("session_id", F.lit("sorting").alias("process"))))


def process_backlog(sessions: DataFrame, processes: DataFrame, outputs: DataFrame, file_roles: DataFrame,
                    overwrite: bool = False) -> DataFrame:
    """Uploaded ephys sessions lacking a process's output that pass its video and prerequisite gates.

    ``processes`` is the fixed process catalog (a handful of rows), so it is
    broadcast to pair every session with every process.
    """
    pairs = (sessions.select("session_id", "session_date")
             .crossJoin(F.broadcast(processes.select("process", "needs_video", "prerequisite"))))
    if not overwrite:
        pairs = pairs.join(outputs, ["session_id", "process"], "left_anti")
    video = file_roles.where(F.col("behavior_video").isNotNull()).select("session_id", F.lit(True).alias("has_video"))
    pre = outputs.select("session_id", F.col("process").alias("prerequisite"), F.lit(True).alias("has_pre"))
    j = pairs.join(video, "session_id", "left").join(pre, ["session_id", "prerequisite"], "left")
    ok = ((~F.coalesce(F.col("needs_video"), F.lit(False)) | F.coalesce(F.col("has_video"), F.lit(False)))
          & (F.col("prerequisite").isNull() | F.coalesce(F.col("has_pre"), F.lit(False))))
    return j.where(ok).select("process", "session_id", "session_date")


def enqueue_backlog(backlog: DataFrame, ingested_ledger: DataFrame) -> DataFrame:
    """Backlog sessions not yet in their process's queue, numbered after its last entry, oldest first."""
    present = ingested_ledger.select("process", F.col("canonical_session_id").alias("session_id")).distinct()
    new = backlog.where(F.col("process") != "sorting").join(present, ["process", "session_id"], "left_anti")
    last = ingested_ledger.groupBy("process").agg(F.max("queue_pos").alias("last_pos"))
    numbered = sequential_positions(new.select("process", "session_id", "session_date"),
                                    ["session_date", "session_id"], ["process"], name="n")
    return (numbered.join(last, "process", "left")
            .select("process", "session_id",
                    (F.coalesce(F.col("last_pos"), F.lit(0)) + F.col("n")).cast("bigint").alias("queue_pos")))


def pending_runs(refreshed: DataFrame, errors: DataFrame, rerun_all: bool = False, rerun_errored: bool = True) -> DataFrame:
    """Refreshed ledger rows that still need a run."""
    err = errors.select(F.col("job_id"), F.lit(True).alias("errored"))
    j = refreshed.join(err, "job_id", "left")
    pending = (F.col("job_id").isNull() & F.col("state").isNull()) | ~F.coalesce(
        F.col("state").isin("completed", "running", "initializing"), F.lit(False))
    if rerun_errored:
        pending = pending | F.coalesce(F.col("errored"), F.lit(False))
    if rerun_all:
        pending = F.lit(True)
    return j.where(pending)


def run_plan(pending: DataFrame, canonical: DataFrame, processes: DataFrame, raw_pick: DataFrame,
             process_picks: DataFrame) -> DataFrame:
    """The input asset each pending run mounts: the raw asset, or the output named by ``input_kind``."""
    p = pending.join(canonical.select("process", "queue_pos", "canonical_session_id"), ["process", "queue_pos"], "left")
    kinds = processes.select("process", "input_kind")
    p = p.join(kinds, "process", "left").withColumn(
        "input_kind", F.coalesce(F.col("input_kind"), F.lit("raw")))
    raw = raw_pick.select(F.col("session_id").alias("canonical_session_id"), F.lit("raw").alias("input_kind"),
                          "asset_id", "name")
    outs = process_picks.select(F.col("session_id").alias("canonical_session_id"),
                                F.col("process").alias("input_kind"), "asset_id", "name")
    j = p.join(raw.unionByName(outs), ["canonical_session_id", "input_kind"], "left")
    has = F.col("asset_id").isNotNull()
    return j.select("process", "session_id", "queue_pos", "job_id", F.col("asset_id").alias("input_asset_id"),
                    F.when(has, F.when(F.col("process") == "sorting", F.lit("ecephys")).otherwise(F.col("name")))
                    .alias("mount"),
                    F.when(~has, F.lit("no_input")).alias("reason"))


def publishable_results(refreshed: DataFrame, canonical: DataFrame, errors: DataFrame, raw_pick: DataFrame,
                        process_picks: DataFrame, asset_names: DataFrame, overwrite: bool = False,
                        cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Finished, error-free jobs without an asset yet, as new catalog rows."""
    done = (refreshed.where((F.col("state") == "completed") & ~F.coalesce(F.col("end_status") == "failed", F.lit(False)))
            .join(errors.select("job_id"), "job_id", "left_anti")
            .join(canonical.select("process", "queue_pos", "canonical_session_id", "subject"),
                  ["process", "queue_pos"], "left"))
    raw = raw_pick.select(F.col("session_id").alias("canonical_session_id"), F.col("name").alias("raw_name"))
    j = done.join(raw, "canonical_session_id", "inner")
    p = F.when(F.col("process") == "sorting", F.lit("sorted")).otherwise(F.col("process"))
    stamp = F.date_format(epoch_to_utc(F.col("created")), "yyyy-MM-dd_HH-mm-ss")
    j = j.withColumn("name", F.concat_ws("_", F.col("raw_name"), p, stamp))
    sorting = j.where(F.col("process") == "sorting").join(asset_names.select("name").distinct(), "name", "left_anti")
    others = j.where(F.col("process") != "sorting")
    if not overwrite:
        have = process_picks.select(F.col("session_id").alias("canonical_session_id"), "process")
        others = others.join(have, ["canonical_session_id", "process"], "left_anti")
    subj = F.lpad(F.col("subject").cast("string"), 6, "0")
    meta = [x for k, v in cfg.result_metadata for x in (F.lit(k), F.lit(v))]
    return sorting.unionByName(others).select(
        "process", "session_id", "job_id", "name",
        F.array(subj, *[F.lit(t) for t in cfg.result_tags]).alias("tags"),
        F.create_map(*meta, F.lit("subject id"), subj).alias("custom_metadata"))


def _in_windows(ts_epoch: Column, windows) -> Column:
    hit = F.lit(False)
    for start, stop in windows:
        hit = hit | ((ts_epoch >= _epoch(start)) & (ts_epoch < _epoch(stop)))
    return hit


def resort_candidates(uploaded_ephys: DataFrame, ephys_flags: DataFrame, ingested_ledger: DataFrame,
                      sorted_pick: DataFrame, errors: DataFrame, include_errored: bool = False,
                      cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Uploaded ephys sessions (and their surface channel recordings) that need sorting again."""
    base = uploaded_ephys.select("session_id", "subject", "session_date", "idx")
    surf = (uploaded_ephys.join(ephys_flags.where("is_surface_channels").select("session_id"), "session_id", "left_semi")
            .select("subject", "session_date", F.lit(1).alias("idx")))
    surf = surf.withColumn("session_id", print_session_id(F.col("subject"), F.col("session_date"), F.col("idx")))
    sessions = base.unionByName(surf.select("session_id", "subject", "session_date", "idx")).dropDuplicates(["session_id"])
    latest = (ingested_ledger.where((F.col("process") == "sorting") & F.col("canonical_session_id").isNotNull())
              .groupBy("canonical_session_id")
              .agg(F.max_by(F.struct(F.col("job.id").alias("job_id"), F.col("job.created").alias("job_created")),
                            F.col("queue_pos")).alias("l"))
              .select(F.col("canonical_session_id").alias("session_id"), F.lit(True).alias("listed"),
                      "l.job_id", "l.job_created"))
    picks = sorted_pick.select("session_id", F.col("name").alias("sorted_name"))
    err = errors.select("job_id", F.lit(True).alias("errored"))
    j = sessions.join(latest, "session_id", "left").join(picks, "session_id", "left").join(err, "job_id", "left")
    asset_date = F.try_to_date(F.regexp_extract(F.substring_index(F.col("sorted_name"), "sorted_", -1),
                                                r"^(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    asset_epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                   asset_date.cast("timestamp_ntz"))
    has_sorted = F.col("sorted_name").contains("sorted_")
    reason = (F.when(F.col("listed").isNull(), F.lit("absent"))
              .when(_in_windows(F.col("job_created"), cfg.bad_sorting_windows), F.lit("bad_job_time"))
              .when(has_sorted & _in_windows(asset_epoch, cfg.bad_sorting_windows), F.lit("bad_asset_date")))
    if include_errored:
        reason = reason.when(F.coalesce(F.col("errored"), F.lit(False)), F.lit("errored"))
    return (j.select("session_id", "subject", "session_date", F.col("idx").cast("int"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def upsert_sorting_queue(ingested_ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """The sorting queue after queueing every changed session: in place when listed, else appended.

    ``changes`` holds ``session_id`` (canonical). Re-applying the same changes
    gives the same rows.
    """
    led = ingested_ledger.where(F.col("process") == "sorting")
    ch = changes.select(F.col("session_id").alias("canonical_session_id")).distinct().withColumn("changed", F.lit(True))
    j = led.join(ch, "canonical_session_id", "left")
    hit = F.coalesce(F.col("changed"), F.lit(False))
    kept = j.select("session_id", "queue_pos", F.when(~hit, F.col("job.id")).alias("job_id"),
                    F.when(~hit, F.col("job.state")).alias("state"))
    last = led.agg(F.max("queue_pos").alias("last_pos"))
    new = (ch.join(led.select("canonical_session_id").where(F.col("canonical_session_id").isNotNull()).distinct(),
                   "canonical_session_id", "left_anti")
           .crossJoin(F.broadcast(last)))  # one row: the last position
    numbered = sequential_positions(new, ["canonical_session_id"], name="n")
    appended = numbered.select(F.col("canonical_session_id").alias("session_id"),
                          (F.coalesce(F.col("last_pos"), F.lit(0)) + F.col("n")).cast("bigint").alias("queue_pos"),
                          F.lit(None).cast("string").alias("job_id"), F.lit(None).cast("string").alias("state"))
    return kept.unionByName(appended)


def nwb_export_requests(sessions: DataFrame, uploads: DataFrame, ephys: DataFrame, raw_pick: DataFrame,
                        sorted_pick: DataFrame) -> DataFrame:
    raw = (uploads.where("is_uploaded").select("session_id")
           .join(raw_pick.select("session_id", "asset_id"), "session_id", "inner")
           .select("session_id", F.lit("raw").alias("mount"), "asset_id"))
    srt = (ephys.where("is_sorted").select("session_id")
           .join(sorted_pick.select("session_id", "asset_id"), "session_id", "inner")
           .select("session_id", F.lit("sorted").alias("mount"), "asset_id"))
    return raw.unionByName(srt).join(sessions.select("session_id"), "session_id", "left_semi")


def as_ledger(refreshed: DataFrame) -> DataFrame:
    """Refreshed queue rows in the ledger's own form; a queued entry has no job at all."""
    fields = {"id": "job_id", "name": "job_name"} | {c: c for c in ("created", "run_time", "state", "end_status", "has_results")}
    known = F.coalesce(*(F.col(c).cast("string") for c in fields.values())).isNotNull()
    job = F.when(known, F.struct(*(F.col(c).alias(name) for name, c in fields.items())))
    return refreshed.select("process", "session_id", "queue_pos", job.alias("job"))


def next_actions(ledger: DataFrame, plan: DataFrame, results: DataFrame) -> DataFrame:
    """What each queue entry needs next, beside the entry.

    Pending entries ``run`` with their input asset, or have ``no_input``;
    others ``wait`` for a job under way, ``publish`` a result that has no
    asset yet, or need ``none``.
    """
    pending = plan.select("process", "queue_pos", "input_asset_id", F.lit(True).alias("pending"))
    finished = results.select("process", "session_id", F.col("job_id").alias("done_id")).distinct().withColumn("finished", F.lit(True))
    rows = ledger.withColumn("done_id", F.col("job.id")).join(pending, ["process", "queue_pos"], "left").join(
        finished, ["process", "session_id", "done_id"], "left")
    action = (F.when(F.col("pending") & F.col("input_asset_id").isNotNull(), "run").when(F.col("pending"), "no_input")
              .when(F.col("job.state").isin("running", "initializing"), "wait").when(F.col("finished"), "publish").otherwise("none"))
    return rows.select("process", "session_id", "queue_pos", "job", action.alias("action"), "input_asset_id")


def append_to_ledger(ledger: DataFrame, appended: DataFrame) -> DataFrame:
    """The whole ledger with appended ``(process, session_id, queue_pos)`` rows queued (null job).

    Existing rows are returned unchanged; running the backlog again on the
    result appends nothing.
    """
    job_type = ledger.schema["job"].dataType
    new = appended.select("process", "session_id", "queue_pos", F.lit(None).cast(job_type).alias("job"))
    return ledger.select("process", "session_id", "queue_pos", "job").unionByName(new)


def merge_sorting_queue(ledger: DataFrame, merged_sorting: DataFrame) -> DataFrame:
    """The whole ledger with its sorting rows replaced by an upserted sorting queue (queued jobs null)."""
    job_type = ledger.schema["job"].dataType
    stored = ledger.where(F.col("process") == "sorting").select("queue_pos", "job")
    sorting = (merged_sorting.join(stored, "queue_pos", "left")
               .select(F.lit("sorting").alias("process"), "session_id", "queue_pos",
                       F.when(F.col("job_id").isNotNull(), F.col("job")).cast(job_type).alias("job")))
    return ledger.where(F.col("process") != "sorting").select("process", "session_id", "queue_pos", "job") \
        .unionByName(sorting)


def write_ledger_snapshot(ledger: DataFrame, path: str) -> None:
    """Writes a ledger as a new snapshot (Parquet has no in-place merge), rows in queue order per process."""
    ledger.repartition("process").sortWithinPartitions("process", "queue_pos").write.mode("overwrite").parquet(path)
