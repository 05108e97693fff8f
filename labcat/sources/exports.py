"""Manifest and queue documents: nested JSON written back from rows, and read again.

A manifest document is ``{type: {project: [entry, ...]}}`` where an entry is
the bare source path or ``{source_path: {option: value, ...}}``. A queue
document is an ordered JSON object of session ids to job records, with null
for queued sessions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labcat.functions.numbering import sequential_positions

JOB_KEYS = ["id", "name", "created", "run_time", "state", "end_status", "has_results"]


def _json_string(c: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped)."""
    arr = F.to_json(F.array(c))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def manifest_documents(entries: DataFrame) -> DataFrame:
    """One row per manifest file, type and project with its entries as a JSON array in entry order.

    ``first_pos`` is the position of its first entry, which orders the
    sections of a written document.
    """
    plain = (F.col("idx").isNull() & F.col("day").isNull() & F.col("ephys_day").isNull()
             & F.col("session_kwargs").isNull() & F.col("notes").isNull()
             & F.coalesce(F.size("issues") <= 0, F.lit(True)))
    config = F.to_json(F.struct(
        "idx", "day", "ephys_day",
        F.coalesce(F.try_parse_json("session_kwargs"), F.col("session_kwargs").cast("variant")).alias("session_kwargs"), "notes",
        F.when(F.size("issues") > 0, F.col("issues")).alias("issues")))
    element = F.when(plain, _json_string(F.col("source_path"))).otherwise(
        F.concat(F.lit("{"), _json_string(F.col("source_path")), F.lit(":"), config, F.lit("}")))
    grp = ["manifest_file", "session_type", "project"]
    docs = (entries.select(*grp, "entry_pos", element.alias("el"))
            .groupBy(*grp)
            .agg(F.array_sort(F.collect_list(F.struct("entry_pos", "el"))).alias("items")))
    return docs.select(*grp, F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["el"]), ","),
                                      F.lit("]")).alias("entries"), F.col("items")[0]["entry_pos"].alias("first_pos"))


def write_manifest_documents(docs: DataFrame, path: str) -> None:
    """One JSON document per manifest file: type, then project, then entries, in the order of first entries."""
    per_type = (docs.groupBy("manifest_file", "session_type")
                .agg(F.array_sort(F.collect_list(F.struct("first_pos", "project", "entries"))).alias("p"),
                     F.min("first_pos").alias("first_pos"))
                .select("manifest_file", "session_type", "first_pos",
                        F.concat(F.lit("{"), F.array_join(F.transform(
                            "p", lambda x: F.concat(_json_string(x["project"]), F.lit(":"), x["entries"])), ","),
                                 F.lit("}")).alias("body")))
    per_file = (per_type.groupBy("manifest_file")
                .agg(F.array_sort(F.collect_list(F.struct("first_pos", "session_type", "body"))).alias("t"))
                .select("manifest_file", F.concat(F.lit("{"), F.array_join(F.transform(
                    "t", lambda x: F.concat(_json_string(x["session_type"]), F.lit(":"), x["body"])), ","),
                    F.lit("}")).alias("value")))
    per_file.select("manifest_file", "value").write.mode("overwrite").partitionBy("manifest_file").text(path)


def read_manifest_documents(spark: SparkSession, path: str) -> DataFrame:
    """Manifest entries from documents written by :func:`write_manifest_documents`, numbered in their order."""
    raw = spark.read.option("wholetext", "true").text(path).withColumn("file", F.input_file_name())
    if "manifest_file" not in raw.columns:
        raw = raw.withColumn("manifest_file", F.regexp_extract("file", r"manifest_file=([^/]+)/", 1))
    doc = raw.select("manifest_file", F.from_json("value", "map<string,map<string,array<variant>>>").alias("d"))
    rows = (doc.select("manifest_file", F.posexplode("d").alias("type_pos", "session_type", "m"))
            .select("manifest_file", "type_pos", "session_type", F.posexplode("m").alias("project_pos", "project", "items"))
            .select("manifest_file", "type_pos", "project_pos", "session_type", "project",
                    F.posexplode("items").alias("pos", "el")))
    rows = sequential_positions(rows.withColumn("el", F.to_json("el")), ["manifest_file", "type_pos", "project_pos", "pos"],
                                name="entry_pos").withColumn("el", F.parse_json("el"))
    obj = F.from_json(F.to_json("el"), "map<string,variant>")
    rows = rows.withColumn("obj", F.when(F.schema_of_variant("el").startswith("OBJECT"), obj))
    rows = rows.select("*", F.explode_outer(F.map_entries("obj")).alias("kv"))
    cfg = F.col("kv.value")
    get = lambda k, t: F.try_variant_get(cfg, f"$.{k}", t)
    options = get("session_kwargs", "variant")
    return rows.select(
        "entry_pos", "manifest_file", "session_type", "project",
        F.coalesce(F.col("kv.key"), F.try_variant_get("el", "$", "string")).alias("source_path"),
        get("idx", "int").alias("idx"), get("day", "int").alias("day"), get("ephys_day", "int").alias("ephys_day"),
        # Options that are no JSON were kept as a string.
        F.when(F.schema_of_variant(options) == "STRING", F.try_variant_get(options, "$", "string")).otherwise(
            F.to_json(options)).alias("session_kwargs"),
        get("notes", "string").alias("notes"),
        F.coalesce(get("issues", "array<string>"), F.array().cast("array<string>")).alias("issues"))


def ledger_documents(ledger: DataFrame) -> DataFrame:
    """One row per process: an ordered JSON object of session ids to job records (null when queued).

    A session listed twice keeps only its later row, at that row's position.
    """
    led = ledger.dropDuplicates(["process", "queue_pos"])
    w = Window.partitionBy("process", "session_id")
    led = led.withColumn("last", F.max("queue_pos").over(w)).where(F.col("queue_pos") == F.col("last"))
    job = F.when(F.col("job").isNotNull(), F.to_json(F.struct(*[F.col(f"job.{k}").alias(k) for k in JOB_KEYS]),
                                                     {"ignoreNullFields": "false"})).otherwise(F.lit("null"))
    pair = F.concat(_json_string(F.col("session_id")), F.lit(":"), job)
    return (led.select("process", "queue_pos", pair.alias("kv"))
            .groupBy("process").agg(F.array_sort(F.collect_list(F.struct("queue_pos", "kv"))).alias("items"))
            .select("process", F.concat(F.lit("{"), F.array_join(F.transform("items", lambda x: x["kv"]), ","),
                                        F.lit("}")).alias("document")))


def write_ledger_documents(docs: DataFrame, path: str) -> None:
    """One JSON file per process, in a folder named by the process."""
    docs.select("process", F.col("document").alias("value")).write.mode("overwrite").partitionBy("process").text(path)


def read_ledger_documents(spark: SparkSession, path: str) -> DataFrame:
    """Queue rows from written documents; order within a process is kept as ``queue_pos`` from 1."""
    raw = spark.read.option("wholetext", "true").text(path)
    if "process" not in raw.columns:
        raw = raw.withColumn("process", F.regexp_extract(F.input_file_name(), r"process=([^/]+)/", 1))
    m = F.from_json("value", "map<string,variant>")
    schema = "struct<id:string,name:string,created:bigint,run_time:bigint,state:string,end_status:string,has_results:boolean>"
    return (raw.select("process", F.posexplode(m).alias("pos", "session_id", "j"))
            .select("process", "session_id", (F.col("pos") + 1).cast("bigint").alias("queue_pos"),
                    F.try_variant_get("j", "$", schema).alias("job")))
