"""Benchmark passages in documents, found by a prefix-filtered containment join.

A window is ten consecutive words of a benchmark item, or the whole of a
shorter item. A document that holds a window holds its rarest word, so that
word alone is the window's prefix: each document word is looked up among the
prefixes, the window's place is bounded by the word's position and the
document's length, and only then are the words compared one by one. Rarity
is counted over all documents. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.session import write_and_read

# Runs of these characters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 100_000  # windows that are broadcast at once; a larger benchmark is searched for in several passes


def _words(text: Column) -> Column:
    """Words in ASCII lower case; other letters stay, as their lower case can depend on their neighbours."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")


def benchmark_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows (``window``: ASCII-lower-cased words) with the ids of the items that hold them.

    Null texts and texts without words have no window.
    """
    words = items.select("item_id", _words(F.col("text")).alias("words")).where(
        F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def _blocks(rows: DataFrame) -> list[DataFrame]:
    """The rows of a written table in blocks that are small enough to broadcast."""
    count = -(-rows.count() // BROADCAST_ROWS)
    return [F.broadcast(rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(count)) == k)) for k in range(count)]


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """For each document: ``n_words``, ``n_hit`` (words inside a window that it holds) and the ``items`` found.

    Null and empty texts have no words. Documents of the same doc_id are
    read as one. An empty benchmark hits nothing.
    """
    windows = write_and_read(benchmark_windows(items, size), "benchmark-windows")
    texts = docs.select("doc_id", _words(F.coalesce("text", F.lit(""))).alias("words"))

    vocabulary = write_and_read(windows.select(F.explode("window").alias("word")).distinct(), "benchmark-words")
    counts = reduce(DataFrame.union, (texts.select(F.explode("words").alias("word")).join(block, "word").groupBy(
        "word").count() for block in _blocks(vocabulary)), vocabulary.select("word", F.lit(0).alias("count")).limit(0))
    rarity = write_and_read(vocabulary.join(counts, "word", "left").fillna(0, ["count"]), "benchmark-rarity")
    spelled = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    rarest = spelled.join(rarity, "word").groupBy("window").agg(
        F.first("items").alias("items"), F.min(F.struct("count", "word", "place")).alias("rarest"))
    # An empty word marks one row of every document, which carries its number of words.
    marker = F.lit("").alias("word"), F.lit(None).cast("int").alias("place")
    prefixes = rarest.select("window", "items", "rarest.word", "rarest.place")
    every = docs.sparkSession.range(1).select(
        F.lit(None).cast("array<string>").alias("window"), F.lit(None).cast(dict(windows.dtypes)["items"]).alias("items"),
        *marker)
    prefixes = write_and_read(prefixes.unionByName(every), "benchmark-prefixes")

    # These steps compile to one loop over a document's words; lambda functions here would copy the text for each word.
    placed = texts.select("doc_id", "words", F.posexplode(F.concat(F.array(F.lit("")), "words")).alias(
        "position", "word"))
    start = F.col("position") - F.col("place")  # of the window, from 1
    length = F.size("window")
    inside = (start >= 1) & (start + length - 1 <= F.size("words"))
    same = F.slice("words", start, length) == F.col("window")
    found = reduce(DataFrame.union, (placed.join(block, "word").where(
        F.col("place").isNull() | F.when(inside, same)) for block in _blocks(prefixes)))
    found = found.select("doc_id", F.size("words").alias("n_words"), F.when(F.col("place").isNotNull(), start).alias(
        "start"), length.alias("length"), "items")
    return _summed(found)


def _summed(found: DataFrame) -> DataFrame:
    """Joins each document's windows: words that several windows cover count once."""
    spans = F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "length"))))
    grouped = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), spans.alias("spans"),
                                          F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("hit"), F.lit(1).alias("next")), lambda done, span: F.struct(
        (done["hit"] + F.greatest(span["start"] + span["length"] - F.greatest(span["start"], done["next"]), F.lit(0)))
        .alias("hit"), F.greatest(done["next"], span["start"] + span["length"]).alias("next")))
    return grouped.select("doc_id", "n_words", covered["hit"].alias("n_hit"), "items")
