"""Named jobs over a folder of tables (``documents``, ``labels``, ``benchmark``), one row for each document or piece."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.llm.decontamination import find_contamination
from labcat.llm.language_id import identify_languages
from labcat.llm.packing import default_rank_file, pack_documents
from labcat.llm.paragraph_dedup import repeated_paragraphs
from labcat.llm.phrases import collocations
from labcat.llm.quality_classifier import score_quality
from labcat.llm.quality_rules import quality_verdicts
from labcat.llm.sharding import shard_by_tree
from labcat.llm.simhash import near_duplicates
from labcat.llm.suffix_dedup import without_repeats
from labcat.llm.token_counts import count_tokens, default_model_file


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _quarter() -> Column:
    """A document's quarter, 0 to 3, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out quarter."""
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(read(spark, folder, "documents"), labels, _quarter() != 2, _quarter() == 3)
    return scored.select("doc_id", (_quarter() == 2).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark, and the items found."""
    found = find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select("doc_id", F.col("n_words").cast("bigint"), F.col("n_hit").cast("bigint"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings of 200 bytes that start anywhere else."""
    cut = without_repeats(read(spark, folder, "documents"), keep_first=False, whole_characters=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def paragraph_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that several places of the documents share, with the document that has each first."""
    return repeated_paragraphs(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 40 shards of near-equal bytes, alike in language, source and length."""
    documents = read(spark, folder, "documents")
    placed = shard_by_tree(documents, 40, {
        "language": F.col("lang"), "source": F.col("source"),
        "length": F.log1p(F.coalesce(F.octet_length("text"), F.lit(0)))})
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on every document, with the counts behind it."""
    return quality_verdicts(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training windows of 2048 tokens, with a checksum of each piece's ids."""
    def each(batches):
        for batch in batches:
            ids = batch.column("token_ids")
            bounds = ids.offsets.to_pylist()
            data = memoryview(ids.values.buffers()[1])[4 * ids.values.offset:]
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])]
            kept = batch.drop_columns(["token_ids"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sums, pa.int64())],
                                             names=[*kept.schema.names, "ids_crc32"])

    pieces = pack_documents(read(spark, folder, "documents"), default_rank_file())
    return pieces.mapInArrow(each, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
                             "sequence_id bigint, offset bigint, ids_crc32 bigint")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary."""
    return count_tokens(read(spark, folder, "documents"), default_model_file())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the other four fifths' known languages for a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(read(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, of those that occur 100 times or more."""
    return collocations(read(spark, folder, "documents"))
