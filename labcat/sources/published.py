"""Tables that readers never see half written.

A published folder keeps every version in a folder of its own. A version is
written in full first; then an empty marker file, named by its number, makes
it the current one. Creating an empty file is a single step on any store, so
a job that dies at any point leaves the previous version in place, and a job
that reads a version keeps it while the next one is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MARKERS = "_versions"


def _open(spark: SparkSession, path: str):
    """The store's file system and a path on it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _current(spark: SparkSession, base: str) -> str | None:
    """The marker of the current version: its number and the name of its folder."""
    store, markers = _open(spark, f"{base}/{_MARKERS}")
    return max((entry.getPath().getName() for entry in store.listStatus(markers)), default=None) if store.exists(markers) else None


def published_folder(spark: SparkSession, base: str) -> str:
    """The folder of the current version."""
    marker = _current(spark, base)
    if marker is None:
        raise FileNotFoundError(f"nothing is published in {base}")
    return f"{base}/{marker.split('-')[1]}"


def publish(spark: SparkSession, base: str, write: Callable[[str], None]) -> str:
    """Lets ``write`` fill a new folder, then makes it the current version; returns that folder.

    Of two jobs that publish at once, both versions are whole and one of them
    is current.
    """
    name = uuid.uuid4().hex
    write(f"{base}/{name}")
    last = _current(spark, base)
    number = int(last.split("-")[0]) + 1 if last else 0
    store, marker = _open(spark, f"{base}/{_MARKERS}/{number:012d}-{name}")
    store.create(marker, False).close()
    return f"{base}/{name}"


def publish_table(table: DataFrame, base: str) -> DataFrame:
    """Replaces the published table as a whole and returns it as written."""
    spark = table.sparkSession
    return spark.read.schema(table.schema).parquet(publish(spark, base, lambda folder: table.write.parquet(folder)))


def publish_tables(tables: dict[str, DataFrame], base: str) -> dict[str, DataFrame]:
    """Replaces several tables in one step; each is a folder of the version."""
    spark = next(iter(tables.values())).sparkSession

    def write(folder: str) -> None:
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")

    folder = publish(spark, base, write)
    return {name: spark.read.schema(table.schema).parquet(f"{folder}/{name}") for name, table in tables.items()}


def read_published(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """The current version of a published table, or of one of several published together."""
    folder = published_folder(spark, base)
    return spark.read.parquet(f"{folder}/{name}" if name else folder)


def publish_checked(rows: DataFrame, base: str, reason: str = "reason") -> DataFrame:
    """Publishes rows without a ``reason`` as table ``keyed`` and the others as ``quarantined``; returns all."""
    parts = publish_tables({"keyed": rows.where(f"{reason} is null"), "quarantined": rows.where(f"{reason} is not null")}, base)
    return parts["keyed"].unionByName(parts["quarantined"])
