"""From raw documents to packed training windows, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its
result is written before the next stage reads it. All stages but the last
return the columns of ``documents``. A null or empty text has no words, so the
quality rules drop it; every later stage would keep it and pack it as an end
token alone. Rows that repeat a doc_id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.llm.decontamination import find_contamination
from labcat.llm.packing import default_rank_file, pack_documents
from labcat.llm.quality_rules import quality_verdicts
from labcat.llm.simhash import near_duplicates
from labcat.llm.suffix_dedup import without_repeats
from labcat.session import write_and_read

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS).join(dropped.select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return _without(docs, quality_verdicts(docs).where("not kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the least doc_id of each group of near duplicates; rows that repeat a doc_id stay together."""
    groups = near_duplicates(docs, shingle=3, distance=2)
    return _without(docs, groups.where("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts strings of 200 bytes that an earlier place has; a document without any text left is dropped."""
    cut = without_repeats(docs, length=200, keep_first=True, keep=["lang", "source", "n_chars"])
    text = F.col("kept").cast("string")
    length = F.when(F.col("n_removed") > 0, F.char_length(text).cast("bigint")).otherwise(F.col("n_chars"))
    return cut.where("n_removed = 0 or octet_length(kept) > 0").select(
        "doc_id", text.alias("text"), "lang", "source", length.alias("n_chars"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, find_contamination(docs, items).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in windows of 2048."""
    return pack_documents(docs, default_rank_file())


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_text", cut_repeats),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
