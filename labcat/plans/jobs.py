"""Jobs over processing job records, their logs and the processing queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.operators import jobs as J
from labcat.operators import queue as Q
from labcat.plans.context import Catalog, materialize
from labcat.session import scratch_path
from labcat.sources.published import publish, publish_tables


class JobsCatalog(Catalog):
    """Adds the job and queue tables to the session catalog; ``ledger`` takes the place of the snapshot's queues."""

    def __init__(self, spark: SparkSession, root: str, ledger: DataFrame | None = None, **options):
        super().__init__(spark, root, **options)
        self._ledger = ledger

    @property
    def job_ledger(self) -> DataFrame:
        return self.t.job_ledger if self._ledger is None else self._ledger

    @property
    def errors(self) -> DataFrame:
        return J.job_error_reasons(self.t.computations, self.t.job_logs)

    @property
    def ledger(self) -> DataFrame:
        return J.ledger_ingest(self.job_ledger)

    @property
    def refreshed(self) -> DataFrame:
        return J.ledger_refresh(self.job_ledger, self.t.computations)

    @property
    def outputs(self) -> DataFrame:
        return Q.process_outputs(self.process_picks, self.sorted_pick)

    def backlog(self, overwrite: bool = False) -> DataFrame:
        return Q.process_backlog(self.uploaded_ephys, self.t.process_catalog, self.outputs, self.file_roles, overwrite)


def job_state_classes(spark: SparkSession, root: str) -> DataFrame:
    return J.job_state_classes(JobsCatalog(spark, root).t.computations)


def job_error_reasons(spark: SparkSession, root: str) -> DataFrame:
    return JobsCatalog(spark, root).errors


def skipped_probes(spark: SparkSession, root: str) -> DataFrame:
    return J.skipped_probes(JobsCatalog(spark, root).t.job_logs)


def job_ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    return JobsCatalog(spark, root).ledger.select(
        "process", "session_id", "canonical_session_id", "queue_pos", "job_id", "job_state", "is_queued",
        "is_superseded")


def _publish_ledger(spark: SparkSession, ledger: DataFrame, output: str | None) -> None:
    publish(spark, output or scratch_path(spark, "ledger"), lambda path: Q.write_ledger_snapshot(ledger, path))


def job_ledger_refresh(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the queues with every stored job replaced by its current record."""
    refreshed = materialize(JobsCatalog(spark, root).refreshed, "refreshed")
    _publish_ledger(spark, Q.as_ledger(refreshed), output)
    return refreshed


def active_job_counts(spark: SparkSession, root: str) -> DataFrame:
    return J.active_job_counts(JobsCatalog(spark, root).refreshed)


def ledger_drift(spark: SparkSession, root: str) -> DataFrame:
    c = JobsCatalog(spark, root)
    return J.ledger_drift(c.t.job_ledger, c.t.computations)


def job_runtime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    c = JobsCatalog(spark, root)
    return J.job_runtime_quantiles(c.t.job_ledger, c.t.computations)


def stalled_jobs(spark: SparkSession, root: str) -> DataFrame:
    return J.stalled_jobs(JobsCatalog(spark, root).t.job_observations)


def job_error_summary(spark: SparkSession, root: str) -> DataFrame:
    c = JobsCatalog(spark, root)
    return J.job_error_summary(c.t.job_ledger, c.errors)


def process_backlog(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    return JobsCatalog(spark, root).backlog(overwrite)


def queue_backlog_enqueue(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the queues with sessions that lack a process's output appended; returns those."""
    c = JobsCatalog(spark, root)
    appended = materialize(Q.enqueue_backlog(c.backlog(False), c.ledger), "appended")
    _publish_ledger(spark, Q.append_to_ledger(J.distinct_ledger(c.job_ledger), appended), output)
    return appended


def queue_run_plan(spark: SparkSession, root: str, rerun_all: bool = False, rerun_errored: bool = True) -> DataFrame:
    c = JobsCatalog(spark, root)
    pending = Q.pending_runs(c.refreshed, c.errors, rerun_all, rerun_errored)
    return Q.run_plan(pending, c.ledger, c.t.process_catalog, c.raw_pick, c.process_picks)


def result_asset_publication(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    c = JobsCatalog(spark, root)
    return Q.publishable_results(c.refreshed, c.ledger, c.errors, c.raw_pick, c.process_picks,
                                 c.data_assets, overwrite, c.cfg)


def sorting_rerun_candidates(spark: SparkSession, root: str, include_errored: bool = False) -> DataFrame:
    c = JobsCatalog(spark, root)
    return Q.resort_candidates(c.uploaded_ephys, c.ephys_flags, c.ledger, c.sorted_pick, c.errors,
                               include_errored, c.cfg)


def processing_cycle(spark: SparkSession, root: str, output: str | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """One cycle of all queues: refresh jobs, append the backlog, and decide what each entry needs next.

    Publishes the next ledger (table ``ledger``), the ``decisions`` and the
    catalog rows of finished results (``new_assets``) in one step. ``ledger``
    is the present one, by default the snapshot's.
    """
    c = JobsCatalog(spark, root, ledger=ledger)
    appended = Q.enqueue_backlog(c.backlog(False), c.ledger)
    following = materialize(Q.append_to_ledger(Q.as_ledger(c.refreshed), appended), "next-ledger")
    entries, refreshed = J.ledger_ingest(following), J.ledger_refresh(following, c.t.computations)
    errors = materialize(c.errors, "job-errors")
    plan = Q.run_plan(Q.pending_runs(refreshed, errors), entries, c.t.process_catalog, c.raw_pick, c.process_picks)
    results = materialize(Q.publishable_results(refreshed, entries, errors, c.raw_pick, c.process_picks, c.data_assets,
                                                False, c.cfg), "new-assets")
    written = publish_tables({"ledger": following, "decisions": Q.next_actions(following, plan, results), "new_assets": results},
                             output or scratch_path(spark, "cycle"))
    return written["decisions"]


def sorting_queue_upsert(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the queues with every session that needs sorting again queued; returns the sorting queue."""
    c = JobsCatalog(spark, root)
    changes = Q.resort_candidates(c.uploaded_ephys, c.ephys_flags, c.ledger, c.sorted_pick, c.errors, False, c.cfg)
    merged = materialize(Q.upsert_sorting_queue(c.ledger, changes), "sorting-queue")
    _publish_ledger(spark, Q.merge_sorting_queue(J.distinct_ledger(c.job_ledger), merged), output)
    return merged


def nwb_export_requests(spark: SparkSession, root: str) -> DataFrame:
    c = JobsCatalog(spark, root)
    return Q.nwb_export_requests(c.registry, c.upload_flags, c.ephys_flags, c.raw_pick, c.sorted_pick)


def outstanding_work_report(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog process: backlog, queued, active, errored and done entries."""
    c = JobsCatalog(spark, root)
    backlog = c.backlog(False).groupBy("process").agg(F.count(F.lit(1)).alias("backlog"))
    err = c.errors.select("job_id", F.lit(True).alias("errored"))
    r = c.refreshed.join(err, "job_id", "left")
    errored = F.coalesce(F.col("errored"), F.lit(False))
    counts = r.groupBy("process").agg(
        F.count_if(F.col("job_id").isNull() & F.col("state").isNull()).alias("queued"),
        F.count_if(F.col("state").isin("running", "initializing")).alias("active"),
        F.count_if(errored).alias("errored"),
        F.count_if((F.col("state") == "completed") & ~errored).alias("done"))
    out = c.t.process_catalog.select("process").join(backlog, "process", "left").join(counts, "process", "left")
    return out.select("process", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k)
                                   for k in ("backlog", "queued", "active", "errored", "done")])
