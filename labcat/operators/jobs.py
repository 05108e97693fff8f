"""Processing jobs: state classes, real failures, log mining and queue (ledger) views.

Log text is the one wide column here. It is reduced to a few booleans on the
log side, before any join, so only those flags are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcat.functions.keys import with_session_key

ACTIVE_STATES = ("running", "initializing")
STARTED_STATES = ("completed", "running", "initializing")
JOB_FIELDS = ["id", "name", "created", "run_time", "state", "end_status", "has_results"]


def job_state_classes(computations: DataFrame) -> DataFrame:
    s = F.col("state")
    return computations.select(
        "job_id", "state",
        F.coalesce(s == "completed", F.lit(False)).alias("is_finished"),
        F.coalesce(s.isin(*ACTIVE_STATES), F.lit(False)).alias("is_active"),
        F.coalesce(s.isin(*STARTED_STATES), F.lit(False)).alias("is_started"))


def log_flags(job_logs: DataFrame) -> DataFrame:
    """Per log: which failure markers its text holds (computed before any shuffle)."""
    t = F.col("text")
    low = F.lower(t)
    return job_logs.select(
        "job_id",
        t.contains("Out of memory.").alias("oom"),
        t.contains("Traceback (most recent call last)").alias("traceback"),
        t.contains("Command error:").alias("command_error"),
        (low.contains("sorting") & low.contains("kilosort") & low.contains("n e x t f l o w")).alias("nextflow_sorting"))


def job_error_reasons(computations: DataFrame, job_logs: DataFrame) -> DataFrame:
    """Jobs that really failed, with the first matching reason.

    State ``failed``, end status ``failed``, ``has_results`` false, empty or
    bare result lists; then, for jobs with an ``output`` result and a log,
    out-of-memory, traceback and command errors in the log, or a nextflow
    sorting log without an ``nwb`` result.
    """
    jobs = computations.where(F.col("state").isin("completed", "failed"))
    j = jobs.join(log_flags(job_logs), "job_id", "left")
    names = F.array_sort(F.col("result_names"))
    bad_results = (F.col("result_names").isNotNull()
                   & ((F.size(names) == 0) | (names == F.array(F.lit("output")))
                      | (names == F.array(F.lit("nextflow"), F.lit("output")))))
    with_log = F.coalesce(F.array_contains("result_names", "output"), F.lit(False)) & F.col("oom").isNotNull()
    no_nwb = ~F.coalesce(F.array_contains("result_names", "nwb"), F.lit(False))
    reason = (F.when(F.col("state") == "failed", F.lit("state_failed"))
              .when(F.col("end_status") == "failed", F.lit("end_failed"))
              .when(F.col("has_results") == F.lit(False), F.lit("no_results"))
              .when(bad_results, F.lit("bad_results"))
              .when(with_log & F.col("oom"), F.lit("out_of_memory"))
              .when(with_log & F.col("traceback"), F.lit("traceback"))
              .when(with_log & F.col("command_error"), F.lit("command_error"))
              .when(with_log & F.col("nextflow_sorting") & no_nwb, F.lit("sorting_no_nwb")))
    return j.select("job_id", reason.alias("reason")).where(F.col("reason").isNotNull())


SKIP_MARKER = "Skipping further processing for this recording"
PROBE_PATTERN = r"[Pp]robe[ _-]?([A-F])"


def skipped_probes(job_logs: DataFrame, probe_pattern: str = PROBE_PATTERN) -> DataFrame:
    """Probe letters whose processing a sorting log skipped, in log order, repeats kept."""
    pieces = F.split(F.col("text"), SKIP_MARKER, -1)
    kept = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    letters = F.transform(kept, lambda p: F.when(
        p.contains("PREPROCESSING"),
        F.regexp_extract(F.substring_index(p, "PREPROCESSING", -1), probe_pattern, 1)))
    found = F.filter(letters, lambda x: x.isNotNull() & (x != ""))
    return job_logs.select("job_id", F.coalesce(F.array_join(found, ""), F.lit("")).alias("skipped"))


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """Queue rows without copies; positions count within a process."""
    return ledger.dropDuplicates(["process", "queue_pos"])


def ledger_ingest(ledger: DataFrame) -> DataFrame:
    """Ledger rows keyed by canonical session, with job id/state, queued and superseded flags."""
    df = with_session_key(distinct_ledger(ledger), "session_id", prefix="k_")
    w = Window.partitionBy("process", "k_session_id")
    latest = F.max("queue_pos").over(w)
    return df.select(
        "process", "session_id", F.col("k_session_id").alias("canonical_session_id"), "queue_pos",
        F.col("job.id").alias("job_id"), F.col("job.state").alias("job_state"),
        F.col("job").isNull().alias("is_queued"),
        F.coalesce(F.col("k_session_id").isNotNull() & (F.col("queue_pos") < latest), F.lit(False)).alias("is_superseded"),
        F.col("k_subject").alias("subject"), F.col("k_session_date").alias("session_date"), F.col("k_idx").alias("idx"),
        F.col("job"))


def ledger_refresh(ledger: DataFrame, computations: DataFrame) -> DataFrame:
    """Every stored job replaced by its current record; queued rows stay null."""
    cur = computations.select(F.col("job_id").alias("cur_id"), F.col("name").alias("cur_name"),
                              F.col("created").alias("cur_created"), F.col("run_time").alias("cur_run_time"),
                              F.col("state").alias("cur_state"), F.col("end_status").alias("cur_end_status"),
                              F.col("has_results").alias("cur_has_results"))
    j = distinct_ledger(ledger).join(cur, F.col("job.id") == F.col("cur_id"), "left")
    hit = F.col("cur_id").isNotNull()

    def pick(field: str, name: str):
        return F.when(hit, F.col(f"cur_{field}")).otherwise(F.col(f"job.{field}")).alias(name)

    return j.select("process", "session_id", "queue_pos", pick("id", "job_id"), pick("name", "job_name"),
                    pick("created", "created"), pick("run_time", "run_time"), pick("state", "state"),
                    pick("end_status", "end_status"), pick("has_results", "has_results"),
                    hit.alias("refreshed"))


def active_job_counts(refreshed: DataFrame) -> DataFrame:
    return refreshed.groupBy("process").agg(F.count_if(F.col("state").isin(*ACTIVE_STATES)).alias("active_jobs"))


def ledger_drift(ledger: DataFrame, computations: DataFrame) -> DataFrame:
    """Ledger rows whose stored job disagrees with the current record (null equals null only)."""
    cur = computations.select(F.col("job_id"), F.col("state").alias("c_state"), F.col("end_status").alias("c_end"),
                              F.col("has_results").alias("c_has"), F.col("run_time").alias("c_rt"))
    j = distinct_ledger(ledger).where(F.col("job").isNotNull()).join(cur, F.col("job.id") == F.col("job_id"), "inner")
    same = (F.col("job.state").eqNullSafe(F.col("c_state")) & F.col("job.end_status").eqNullSafe(F.col("c_end"))
            & F.col("job.has_results").eqNullSafe(F.col("c_has")) & F.col("job.run_time").eqNullSafe(F.col("c_rt")))
    return j.where(~same).select("process", "session_id", "queue_pos", "job_id",
                                 F.col("job.state").alias("stored_state"), F.col("c_state").alias("current_state"))


def job_runtime_quantiles(ledger: DataFrame, computations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile run time of finished jobs per queue (sketch-based, rank error 1/accuracy)."""
    jobs = distinct_ledger(ledger).where(F.col("job.id").isNotNull()).select(
        "process", F.col("job.id").alias("job_id")).distinct()
    done = computations.where((F.col("state") == "completed") & F.col("run_time").isNotNull()).select("job_id", "run_time")
    j = jobs.join(done, "job_id", "inner")
    q = F.percentile_approx("run_time", [0.5, 0.9], accuracy)
    return (j.groupBy("process").agg(F.count(F.lit(1)).alias("n_jobs"), q.alias("q"))
            .select("process", "n_jobs", F.col("q")[0].cast("bigint").alias("p50_run_time"),
                    F.col("q")[1].cast("bigint").alias("p90_run_time")))


def latest_observations(observations: DataFrame) -> DataFrame:
    """Per job, the observation with the greatest ``(observed_at, event_id)``; repeats count once."""
    cols = ["event_id", "observed_at", "state", "end_status", "has_results", "run_time", "result_names"]
    return (observations.groupBy("job_id")
            .agg(F.max_by(F.struct(*cols), F.struct("observed_at", "event_id")).alias("o"))
            .select("job_id", *[F.col(f"o.{c}").alias(c) for c in cols]))


def stalled_jobs(observations: DataFrame, max_silence_hours: float = 24.0) -> DataFrame:
    """Jobs still active in their latest observation and silent for longer than ``max_silence_hours``."""
    latest = latest_observations(observations)
    t = observations.agg(F.max("observed_at").alias("t_ref"))
    silent = F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.col("t_ref")) / 3.6e9
    # t holds one row: the reference time.
    return (latest.crossJoin(F.broadcast(t))
            .where(F.col("state").isin("initializing", "running", "finalizing")
                   & (F.col("observed_at") < F.col("t_ref") - F.expr(f"INTERVAL {int(max_silence_hours * 3600)} SECONDS")))
            .select("job_id", "state", "observed_at", silent.alias("silent_hours")))


def job_error_summary(ledger: DataFrame, errors: DataFrame) -> DataFrame:
    pairs = distinct_ledger(ledger).where(F.col("job").isNotNull()).select(
        "process", F.col("job.id").alias("job_id")).distinct()
    return (pairs.join(errors, "job_id", "inner").groupBy("process", "reason")
            .agg(F.count_distinct("job_id").alias("n_jobs")))
