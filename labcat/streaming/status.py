"""Keeps the session status table current while new catalog assets arrive.

A late asset can renumber its recording day's acquisitions, and a facemap
output's validity depends on the asset it was made from, so each batch
recomputes every subject-day it touches (the days of the new assets and of
assets made from them) in full, from all assets seen so far. Untouched rows
are carried over. Every batch writes versioned snapshots named by its batch
id, built only from the previous version, so replaying a batch after a
restart rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labcat.functions.keys import parse_acquisition
from labcat.operators.status import STATUS_COLUMNS
from labcat.sources.tables import SCHEMAS
from labcat.streaming.storage import path_exists


def read_asset_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["data_assets"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _days(assets: DataFrame) -> DataFrame:
    a = parse_acquisition(F.col("name"))
    return (assets.select(a.subject.alias("subject"), a.session_date.alias("session_date"))
            .where(F.col("subject").isNotNull()).distinct())


def touched_days(new_assets: DataFrame, all_assets: DataFrame) -> DataFrame:
    """Days of the new assets and of every asset whose provenance names a new asset."""
    ids = new_assets.select(F.col("asset_id").alias("parent_id")).distinct()
    children = (all_assets.select("asset_id", "name", F.explode("provenance").alias("parent_id"))
                .join(ids, "parent_id", "left_semi"))
    return _days(new_assets).unionByName(_days(children)).distinct()


def status_for_days(spark: SparkSession, root: str, assets: DataFrame, days: DataFrame | None,
                    registry: DataFrame | None = None) -> DataFrame:
    """Status rows (with ``subject`` and ``session_date``) of the sessions on ``days`` (all when None)."""
    from labcat.plans.context import Catalog

    return Catalog(spark, root, data_assets=assets, session_days=days, registry=registry).status


def start_status_refresh(spark: SparkSession, root: str, new_assets: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Starts the refresh; snapshot ``v=<batch id>`` of assets and status is written per batch.

    The session registry does not depend on assets, so it is built once when
    the stream starts and shared by every batch.
    """
    from labcat.plans.context import Catalog

    registry = Catalog(spark, root).registry

    def refresh(batch: DataFrame, batch_id: int) -> None:
        prev_status = f"{output}/status/v={batch_id - 1}"
        have_prev = batch_id > 0 and path_exists(spark, prev_status)
        # Each batch's assets go to their own folder (overwritten on replay); the assets seen so far are
        # the folders up to this batch, so no batch rewrites earlier ones.
        batch.write.mode("overwrite").parquet(f"{output}/assets/batch={batch_id}")
        all_assets = (spark.read.parquet(f"{output}/assets").where(F.col("batch") <= batch_id)
                      .drop("batch").dropDuplicates(["asset_id"]))
        if have_prev:
            days = touched_days(batch, all_assets)
            days.write.mode("overwrite").parquet(f"{output}/touched/v={batch_id}")
            days = spark.read.parquet(f"{output}/touched/v={batch_id}")
            fresh = status_for_days(spark, root, all_assets, days, registry)
            old = spark.read.parquet(prev_status)
            kept = old.join(days, ["subject", "session_date"], "left_anti")
            new = kept.unionByName(fresh)
        else:
            new = status_for_days(spark, root, all_assets, None, registry)
        new.write.mode("overwrite").parquet(f"{output}/status/v={batch_id}")
        spark.createDataFrame([(batch_id,)], "version long").write.mode("overwrite").parquet(f"{output}/latest")

    writer = new_assets.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_status(spark: SparkSession, output: str) -> DataFrame:
    """The latest written status table."""
    version = spark.read.parquet(f"{output}/latest").first()["version"]
    return spark.read.parquet(f"{output}/status/v={version}").select(*STATUS_COLUMNS)
