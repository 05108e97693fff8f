"""Paragraphs that other documents repeat, also with a few words changed.

Paragraphs are lines of ``least_words`` words or more. MinHash bands bring
together paragraphs whose five-word shingles are alike, exact Jaccard
similarity verifies them, and connected components make classes; every
occurrence but a class's first is marked for removal. Equal paragraphs are
compared once.

Passages that documents share inside different lines, or across several, are
found by winnowing: of every few consecutive word windows of a text, wherever
its lines break, the one with the least hash is looked up in all documents.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcat.llm.blocks import lists_of, map_texts
from labcat.llm.components import connected_components
from labcat.session import write_and_read

MIX = np.uint64(0x9E3779B97F4A7C15)


def tune_bands(threshold: float, recall: float = 0.99, hashes: int = 40) -> tuple[int, int]:
    """Bands and rows with the longest rows that still find ``recall`` of the pairs at the threshold."""
    fits = [(hashes // rows, rows) for rows in range(1, hashes + 1)
            if 1 - (1 - threshold ** rows) ** (hashes // rows) >= recall]
    return max(fits, key=lambda fit: fit[1])


def _hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word in ASCII lower case, words of every line, and lines of every text."""
    import xxhash

    parts = [text.lower().split(b"\n") for text in texts]
    lines = [line.split() for line in chain.from_iterable(parts)]
    counts = np.fromiter(map(len, lines), np.int64, len(lines))
    words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(lines)), np.uint64, counts.sum())
    return words, counts, np.fromiter(map(len, parts), np.int64, len(parts))


def _windows(words: np.ndarray, length: int) -> np.ndarray:
    """Digest of every ``length`` consecutive words."""
    digests = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for k in range(length):
        digests = digests * MIX + words[k:k + len(digests)]
    return digests ^ (digests >> np.uint64(29))


def paragraph_shingles(texts: list[bytes], least_words: int, shingle: int) -> tuple[np.ndarray, ...]:
    """The long enough lines of some texts, and the shingles of all these lines in one array.

    Returns each line's text number, place in the text, number of words,
    digest and number of shingles, then the shingles line by line.
    """
    words, counts, lines = _hashed_words(texts)
    chosen = np.flatnonzero(counts >= max(least_words, shingle))
    text = np.repeat(np.arange(len(texts)), lines)[chosen]
    place = chosen - (np.cumsum(lines) - lines)[text]
    n = counts[chosen] - shingle + 1
    starts = np.cumsum(n) - n
    within = np.arange(n.sum()) - np.repeat(starts, n)
    shingles = _windows(words, shingle)[np.repeat((np.cumsum(counts) - counts)[chosen], n) + within]
    powers = np.cumprod(np.full(n.max(initial=0), MIX))
    digest = np.add.reduceat(shingles * powers[within], starts) if len(n) else np.zeros(0, np.uint64)
    return text, place, counts[chosen], digest.view(np.int64), n, shingles


def text_pieces(text: bytes, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, line of the first and of the last word, and digest of the pieces that stand for a text.

    Pieces are ``length`` words in ASCII lower case. Any ``length + window - 1``
    words that two texts share hold a piece that is chosen in both.
    """
    words, counts, _ = _hashed_words([text])
    digests = _windows(words, length)
    if not len(digests):
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(digests, min(window, len(digests))).argmin(axis=1)
    starts = np.unique(least + np.arange(len(least)))
    line_of = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return starts.astype(np.int32), line_of[starts], line_of[starts + length - 1], digests[starts]


def _band_keys(values: np.ndarray, lengths: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key for each paragraph and band, from the least hash under each of bands x rows permutations."""
    factors = np.random.default_rng(3).integers(0, 1 << 63, (bands * rows, 2), np.uint64) * 2 + 1
    keys = np.zeros((len(lengths), bands), np.uint64)
    if len(lengths):
        starts = np.cumsum(lengths) - lengths
        for k, (factor, shift) in enumerate(factors):
            mixed = values * factor + shift
            least = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(29)), starts)
            keys[:, k // rows] = (keys[:, k // rows] ^ least) * MIX
    return keys


def _paragraphs(docs: DataFrame, least_words: int, shingle: int, bands: tuple[int, int] | None = None) -> DataFrame:
    """doc_id, place, number of words and digest of every paragraph, and its band ``keys`` if bands are given."""
    def each(block: pa.RecordBatch) -> pa.RecordBatch:
        text, place, words, digest, n, shingles = paragraph_shingles(
            block.column("text").cast(pa.binary()).to_pylist(), least_words, shingle)
        columns = {"doc_id": block.column("doc_id").take(pa.array(text)), "place": pa.array(place, pa.int32()),
                   "words": pa.array(words, pa.int32()), "digest": pa.array(digest)}
        if bands:
            keys = _band_keys(shingles, n, *bands)
            columns["keys"] = lists_of(keys.ravel().view(np.int64), np.full(len(n), bands[0]), pa.int64())
        return pa.RecordBatch.from_pydict(columns)

    return map_texts(docs, ["doc_id"], each, "doc_id bigint, place int, words int, digest bigint"
                     + (", keys array<bigint>" if bands else ""))


def _shingle_sets(docs: DataFrame, wanted: DataFrame, least_words: int, shingle: int) -> DataFrame:
    """Digest and distinct shingles of the ``wanted`` paragraphs (doc_id, place), read again from their documents."""
    def each(block: pa.RecordBatch) -> pa.RecordBatch:
        text, place, _, digest, n, shingles = paragraph_shingles(
            block.column("text").cast(pa.binary()).to_pylist(), least_words, shingle)
        places = block.column("places")
        asked = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy()) << 32 | places.flatten().to_numpy()
        chosen = np.isin(text << 32 | place, asked)
        return pa.RecordBatch.from_pydict({"digest": pa.array(digest[chosen]), "shingles": lists_of(
            shingles[np.repeat(chosen, n)].view(np.int64), n[chosen], pa.int64())})

    places = wanted.groupBy(F.col("doc_id").alias("holder")).agg(F.collect_list("place").alias("places"))
    holders = docs.select("doc_id", "text").join(places, F.col("doc_id").eqNullSafe(F.col("holder")))
    return map_texts(holders, ["places"], each, "digest bigint, shingles array<bigint>").select(
        "digest", F.array_distinct("shingles").alias("shingles"))


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shingles' Jaccard similarity reaches the threshold."""
    both = pairs.where("a != b").distinct().join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared >= threshold * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _commonness(sets: DataFrame) -> DataFrame:
    """Each paragraph's shingles: their number, how many another paragraph has too, and in how many they are on average."""
    each = sets.select("digest", F.explode("shingles").alias("shingle"))
    return each.join(each.groupBy("shingle").agg(F.count("*").alias("n")), "shingle").groupBy("digest").agg(
        F.count("*").alias("size"), F.count_if(F.col("n") > 1).alias("shared"), F.avg("n").alias("common"))


def similar_paragraphs(distinct: DataFrame, docs: DataFrame, threshold: float, least_words: int = 5, shingle: int = 5,
                       bucket_rows: int = 20) -> DataFrame:
    """Links between distinct paragraphs (digest, keys, and doc_id and place of one occurrence) that are alike.

    Shingles are read from ``docs`` for those paragraphs only that share a
    bucket with another.

    In a bucket of up to ``bucket_rows`` all pairs are candidates. In a
    larger one its members are first compared with the one whose shingles are
    the most common: changed copies of one text are most like that text.
    Members outside the bucket's largest class are then compared with all of
    it, unless they have too many shingles that no other paragraph has.
    """
    members = distinct.select("digest", F.explode("keys").alias("key"))
    at = ["key"]
    sizes = members.groupBy(*at).agg(F.count("*").alias("n"))
    members = write_and_read(members.join(sizes.where("n > 1"), at), "paragraph-buckets")
    met = distinct.select("digest", "doc_id", "place").join(members.select("digest").distinct(), "digest", "left_semi")
    sets = write_and_read(_shingle_sets(docs, met, least_words, shingle).groupBy("digest").agg(
        F.first("shingles").alias("shingles")), "paragraph-shingles")
    small, large = members.where(F.col("n") <= bucket_rows), members.where(F.col("n") > bucket_rows)
    pairs = small.select(*at, F.col("digest").alias("a")).join(small.select(*at, F.col("digest").alias("b")), at).where(
        "a < b").select("a", "b")
    crowded = write_and_read(_commonness(sets.join(large.select("digest").distinct(), "digest", "left_semi")),
                             "crowded-paragraphs")
    large = large.select(*at, "digest").join(crowded, "digest")
    centres = large.groupBy(*at).agg(F.max_by("digest", F.struct("common", "digest")).alias("b"))
    pairs = pairs.union(large.join(centres, at).select(F.col("digest").alias("a"), "b"))
    links = write_and_read(_verified(pairs, sets, threshold), "paragraph-links")
    if crowded.isEmpty():
        return links
    classes = connected_components(links).withColumnRenamed("node", "digest")
    placed = write_and_read(large.join(classes, "digest", "left").select(
        *at, "digest", "size", "shared", F.coalesce("component", "digest").alias("component")), "crowded-buckets")
    main = placed.groupBy(*at, "component").count().groupBy(*at).agg(F.max_by("component", "count").alias("main"))
    rest = placed.join(main, at).where("component != main").select(
        *at, F.col("digest").alias("a"), F.col("component").alias("own"), F.col("size").alias("a_size"),
        F.col("shared").alias("a_shared"))
    # The most that two paragraphs can have in common, against what the threshold asks for.
    possible = F.least("shared", "a_shared") * (1 + threshold) >= threshold * (F.col("size") + F.col("a_size")) - 1e-6
    more = rest.join(placed, at).where((F.col("component") != F.col("own")) & possible).select(
        F.least("a", "digest").alias("a"), F.greatest("a", "digest").alias("b"))
    return links.union(_verified(more, sets, threshold))


def _pieces(docs: DataFrame, length: int, window: int) -> DataFrame:
    def each(block: pa.RecordBatch) -> pa.RecordBatch:
        found = [text_pieces(text, length, window) for text in block.column("text").cast(pa.binary()).to_pylist()]
        ids = np.repeat(block.column("doc_id").to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
        start, place, last, digest = map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, (
            start, place, last, digest.view(np.int64)))], names=["doc_id", "start", "place", "last", "digest"])

    return map_texts(docs, ["doc_id"], each, "doc_id bigint, start int, place int, last int, digest bigint")


def shared_passages(docs: DataFrame, lines: DataFrame, length: int = 16, window: int = 7) -> DataFrame:
    """Passages that an earlier or later document has too, outside the given ``lines`` (doc_id, place).

    Every ``length + window - 1`` words in a row that two documents share are
    found. With the defaults, so is each passage of 30 words or more that
    reaches a similarity of 0.8: the words between its changes are enough.
    ``place`` is the line in which a passage begins, ``start`` and ``stop``
    are its words, counted over the whole text.
    """
    pieces = _pieces(docs, length, window)
    # Written first: a small table is then broadcast, and the pieces stay where they are.
    shared = write_and_read(pieces.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias(
        "other")).where("first_doc_id != other").drop("other"), "shared-pieces")
    inside = lines.select("doc_id", "place", F.col("place").alias("last")).distinct()
    found = pieces.join(shared, "digest").join(inside, ["doc_id", "place", "last"], "left_anti")
    same = Window.partitionBy("doc_id", "first_doc_id").orderBy("start")
    begins = F.coalesce(F.col("start") > F.lag("start").over(same) + length, F.lit(True)).cast("int")
    numbered = found.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(same))
    return numbered.groupBy("doc_id", "first_doc_id", "passage").agg(
        F.min("place").alias("place"), F.min("start").alias("start"), (F.max("start") + length).alias("stop")).select(
        "doc_id", "place", "first_doc_id", (F.col("doc_id") != F.col("first_doc_id")).alias("removed"), "start", "stop")


def repeated_paragraphs(docs: DataFrame, threshold: float = 0.8, least_words: int = 5, shingle: int = 5) -> DataFrame:
    """Text that occurs more than once: doc_id, ``place`` (line), ``first_doc_id``, ``removed``, ``words``, ``start``, ``stop``.

    ``first_doc_id`` holds the class's first occurrence, which alone is not
    ``removed``. Paragraphs without a like are not returned, nor are null,
    empty and short texts. Rows that repeat a doc_id repeat its paragraphs.
    Passages outside such paragraphs follow, with their first and last word
    (``start``, ``stop``); a whole paragraph has null there. ``words`` is the
    length of either, for those who want to keep short common lines.
    """
    found = _paragraphs(docs, least_words, shingle, tune_bands(threshold))
    distinct = write_and_read(found.groupBy("digest").agg(F.first(F.struct("doc_id", "place", "keys")).alias("one")).select(
        "digest", "one.*"), "distinct-paragraphs")
    classes = connected_components(similar_paragraphs(distinct, docs, threshold, least_words, shingle))
    placed = _paragraphs(docs, least_words, shingle).join(classes.withColumnRenamed("node", "digest"), "digest", "left")
    placed = write_and_read(placed.select(
        "doc_id", "place", "words", F.coalesce("component", "digest").alias("component")), "placed-paragraphs")
    repeated = placed.groupBy("component").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))
    lines = write_and_read(placed.join(repeated.where("n > 1"), "component").select(
        "doc_id", "place", F.col("first.doc_id").alias("first_doc_id"),
        (F.struct("doc_id", "place") != F.col("first")).alias("removed"), "words"), "repeated-paragraphs")
    whole = F.lit(None).cast("int")
    passages = shared_passages(docs, lines).withColumn("words", F.expr("stop - start"))
    return lines.select("*", whole.alias("start"), whole.alias("stop")).unionByName(passages)
