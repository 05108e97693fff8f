"""Latest job states from a stream of observations, and active job counts per queue.

Observations may repeat and arrive late. The state kept per job is the
observation with the greatest ``(observed_at, event_id)``, so a repeated or
older observation changes nothing and the result does not depend on arrival
order or batch boundaries. Each micro-batch's changed states are written
under ``batch=<id>`` (overwritten on replay), which makes the sink idempotent;
progress and aggregation state live in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labcat.sources.tables import SCHEMAS

STATE_COLUMNS = ["event_id", "observed_at", "state", "end_status", "has_results", "run_time", "result_names"]


def read_observation_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["job_observations"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def latest_state_updates(observations: DataFrame) -> DataFrame:
    """Streaming aggregate: the kept observation per job (emit changed jobs in update mode)."""
    return (observations.groupBy("job_id")
            .agg(F.max_by(F.struct(*STATE_COLUMNS), F.struct("observed_at", "event_id")).alias("o"))
            .select("job_id", *[F.col(f"o.{c}").alias(c) for c in STATE_COLUMNS]))


def start_job_state_stream(observations: DataFrame, output: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Starts the job state stream; changed states of each batch go to ``<output>/batch=<id>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = (latest_state_updates(observations).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_job_states(spark: SparkSession, output: str) -> DataFrame:
    """Current state per job from the written updates: the last kept observation of each job."""
    updates = spark.read.parquet(output).drop("batch")
    return (updates.groupBy("job_id")
            .agg(F.max_by(F.struct(*STATE_COLUMNS), F.struct("observed_at", "event_id")).alias("o"))
            .select("job_id", *[F.col(f"o.{c}").alias(c) for c in STATE_COLUMNS]))


def active_jobs_by_process(states: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct active jobs per queue; a job listed in two queues counts in both."""
    owners = (ledger.where(F.col("job.id").isNotNull())
              .select("process", F.col("job.id").alias("job_id")).distinct())
    j = owners.join(states.select("job_id", "state"), "job_id", "inner")
    return (j.groupBy("process")
            .agg(F.count_distinct(F.when(F.col("state").isin("running", "initializing"), F.col("job_id")))
                 .alias("active_jobs")))
