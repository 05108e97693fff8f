"""Phrases whose words come together far more often than chance.

All phrases of two to five words are counted exactly, size by size. A phrase
can only be frequent if the two phrases that it is made of, without its last
and without its first word, are frequent, so it is packed as the 32-bit
numbers of these two. Every block of text counts its packed phrases in
quotient filters: an invertible permutation scatters the 64-bit keys, their
high bits (the quotient) are stored by position and only the low bits (the
remainder) as such. Nothing is lost, so the filters of all blocks for one
range of keys merge to exact counts. A range sends the numbers of its frequent
phrases back to the blocks that hold them, which then count one word further.

Most pairs of words are rare. A first round of filters therefore adds up short
hashes of all pairs: a pair whose hash is not frequent cannot be frequent, and
only the others are counted exactly.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcat.llm.blocks import text_blocks
from labcat.session import write_and_read

BLOCK_BYTES = 12 << 20  # text that is counted together
RANGE_BYTES = 12 << 20  # text of the corpus for each range of keys
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(46 if b in _BREAKS else b | 32 if 65 <= b <= 90 else 32 if b == 9 else b for b in range(256))
_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_PARTS = pa.list_(pa.struct([("range", pa.int32()), ("first", pa.int64()), ("words", pa.list_(pa.string())),
                             ("counts", pa.list_(pa.int64()))]))
_FILTERS = pa.list_(pa.struct([("range", pa.int32()), ("filter", pa.binary())]))


def scatter(keys: np.ndarray) -> np.ndarray:
    """A fixed permutation of all 64-bit numbers that spreads neighbours."""
    for factor in _FACTORS:
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(32))


def gather(keys: np.ndarray) -> np.ndarray:
    """The inverse of :func:`scatter`."""
    keys = keys ^ (keys >> np.uint64(32))
    for factor in reversed(_FACTORS):
        keys = keys * np.uint64(pow(factor, -1, 1 << 64))
        keys = keys ^ (keys >> np.uint64(32))
    return keys


def pack_filter(keys: np.ndarray, counts: np.ndarray, shared: int) -> bytes:
    """A counting quotient filter of distinct, sorted 64-bit keys whose first ``shared`` bits are the same.

    Holds how many keys each quotient has, the remainders in whole bytes, a
    byte for each count, and the counts that need more.
    """
    free = 64 - shared
    width = min(8, -(-(free - max(0, len(keys).bit_length() - 3)) // 8))
    quotient_bits = max(0, free - 8 * width)
    quotients = (keys >> np.uint64(8 * width)) & np.uint64((1 << quotient_bits) - 1) if quotient_bits else np.zeros(len(keys), np.uint64)
    large = counts > 254
    return b"".join([
        struct.pack("<IBB", len(keys), quotient_bits, width),
        np.bincount(quotients.astype(np.int64), minlength=1 << quotient_bits).astype("<u4").tobytes(),
        np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes(),
        np.where(large, 255, counts).astype(np.uint8).tobytes(), counts[large].astype("<i8").tobytes()])


def unpack_filter(data: bytes, shared: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a filter whose keys begin with the bits of ``prefix``."""
    size, quotient_bits, width = struct.unpack_from("<IBB", data)
    at = 6 + (4 << quotient_bits)
    quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), np.frombuffer(data, "<u4", 1 << quotient_bits, 6))
    keys = np.zeros((size, 8), np.uint8)
    keys[:, :width] = np.frombuffer(data, np.uint8, size * width, at).reshape(size, width)
    keys = keys.view("<u8").ravel()
    if width < 8:
        keys = keys | quotients << np.uint64(8 * width)
    if shared:
        keys = keys & np.uint64((1 << 64 - shared) - 1) | np.uint64(prefix << 64 - shared)
    at += size * width
    counts = np.frombuffer(data, np.uint8, size, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", -1, at + size)
    return keys, counts


def _pair_hashes(numbers: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two words follow each other without a break, and the ``width``-bit hash of each such pair."""
    places = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    left, right = (hashes[numbers[places + k]].astype(np.uint64) for k in (0, 1))
    return places, scatter(left << np.uint64(32) | right) >> np.uint64(64 - width)


def _filters(keys: np.ndarray, bits: int, width: int = 64) -> list[dict]:
    """Counts keys of ``width`` bits in one filter for each range, which is given by their first ``bits``."""
    keys, counts = np.unique(keys, return_counts=True)
    edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(width - bits))
    return [{"range": r, "filter": pack_filter(keys[a:b], counts[a:b], 64 - width + bits)}
            for r, (a, b) in enumerate(zip(edges, np.append(edges[1:], len(keys)))) if b > a]


def _numbered_blocks(docs: DataFrame, bits: int, width: int) -> DataFrame:
    """Blocks of text of one language as numbers of their own words; 0 is a break that no phrase crosses.

    A block's words are numbered range by range (``parts``: words with their
    counts, after the ``first`` numbers), where a range is a part of their checksums.
    ``filters`` count the hashes of pairs of words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial = count(TaskContext.get().partitionId() << 32)
        fresh = lambda: (defaultdict(count(1).__next__, {b".": 0}), [])
        held, size = defaultdict(fresh), 0

        def rows() -> Iterator[pa.RecordBatch]:
            for language, (words, numbers) in held.items():
                joined = np.concatenate(numbers)
                counts = np.bincount(joined, minlength=len(words))[1:]
                words = list(words)[1:]
                hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
                ranges = hashes & np.uint32((1 << bits) - 1)
                order = np.argsort(ranges, kind="stable")
                renumbered = np.zeros(len(words) + 1, np.uint32)
                renumbered[order + 1] = np.arange(1, len(words) + 1)
                edges = np.searchsorted(ranges[order], np.arange((1 << bits) + 1))
                parts = [{"range": r, "first": a, "counts": counts[order[a:b]],
                          "words": [f"{language} {words[k].decode('utf-8', 'replace')}" for k in order[a:b]]}
                         for r, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                joined, hashes = renumbered[joined], np.append(np.uint32(0), hashes[order]) ^ np.uint32(zlib.crc32(language.encode()))
                filters = _filters(_pair_hashes(joined, hashes, width)[1], bits, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(serial)]), pa.array([language]), pa.array([int(counts.sum())]),
                     pa.array([_planes(joined)], pa.binary()), pa.array([hashes.tobytes()], pa.binary()),
                     pa.array([parts], _PARTS), pa.array([filters], _FILTERS)],
                    names=["block", "lang", "n", "numbers", "hashes", "parts", "filters"])

        for part in text_blocks(batches):
            for text, language in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("lang").to_pylist()):
                words, numbers = held[language]
                found = text.translate(_PLAIN).replace(b".", b" . ").split()
                found.append(b".")
                numbers.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                size += len(text)
            if size >= BLOCK_BYTES:
                yield from rows()
                held, size = defaultdict(fresh), 0
        yield from rows()

    return docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(
        run, "block bigint, lang string, n bigint, numbers binary, hashes binary, "
             "parts array<struct<range:int,first:bigint,words:array<string>,counts:array<bigint>>>, "
             "filters array<struct<range:int,filter:binary>>")


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with all first bytes first, then all second ones, and so on."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)


def _from_planes(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], 4 * size), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _number_frequent(keys: np.ndarray, counts: np.ndarray, least: int, number: int, bits: int) -> tuple[np.ndarray, ...]:
    """Numbers the keys of range ``number`` whose counts add up to ``least``; no other range gives the same numbers.

    Returns the number of each entry (0: not frequent), and for each frequent
    key the place of one entry, its number and its count.
    """
    order = np.argsort(keys, kind="stable")  # merges sorted parts
    firsts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    totals = np.add.reduceat(counts[order], firsts)
    frequent = totals >= least
    ids = np.where(frequent, 1 + number + ((np.cumsum(frequent) - 1) << bits), 0)
    if ids.max() > 0xFFFFFFFF:
        raise OverflowError("more frequent phrases of one size than 32 bits can number")
    of_entry = np.zeros(len(keys), np.int64)
    of_entry[order] = np.repeat(ids, np.diff(np.append(firsts, len(keys))))
    return of_entry, order[firsts[frequent]], ids[frequent], totals[frequent]


def _merged_words(blocks: DataFrame, bits: int, least: int) -> DataFrame:
    """Adds up all blocks' words range by range.

    Returns the frequent words (``words``, led by their language, with new
    ``ids`` and ``counts``) of each range, with a null ``block``, and for each
    block its own numbers of them (``keys``) with the new ones.
    """
    def merge(rows: pa.Table) -> pa.Table:
        words = pa.concat_arrays(part.flatten() for part in rows.column("words").chunks)
        counts = pa.concat_arrays(part.flatten() for part in rows.column("counts").chunks).to_numpy()
        keys = words.dictionary_encode().indices.to_numpy()
        of_entry, places, ids, totals = _number_frequent(keys, counts, least, rows.column("range")[0].as_py(), bits)
        out = [{"block": None, "words": words.take(pa.array(places)).to_pylist(), "ids": ids, "counts": totals}] if len(ids) else []
        at = 0
        for block, first, size in zip(rows.column("block").to_pylist(), rows.column("first").to_pylist(),
                                      pc.list_value_length(rows.column("words")).to_pylist()):
            hit = np.flatnonzero(of_entry[at:at + size])
            if len(hit):
                out.append({"block": block, "keys": first + 1 + hit, "ids": of_entry[at + hit]})
            at += size
        return pa.Table.from_pylist(out, schema=pa.schema([
            ("block", pa.int64()), ("words", pa.list_(pa.string())), *((c, pa.list_(pa.int64())) for c in ("keys", "ids", "counts"))]))

    parts = blocks.select("block", F.explode("parts").alias("part")).select("block", "part.*")
    return parts.groupBy("range").applyInArrow(
        merge, "block bigint, words array<string>, keys array<bigint>, ids array<bigint>, counts array<bigint>")


def _pairs(numbers: np.ndarray) -> np.ndarray:
    """Each number packed with the next one; 0 where either is 0."""
    left, right = numbers[:-1].astype(np.uint64), numbers[1:].astype(np.uint64)
    return np.append(np.where((left > 0) & (right > 0), left << np.uint64(32) | right, np.uint64(0)), np.uint64(0))


def _lookup(wanted: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The id of each wanted key, or 0."""
    if not len(keys):
        return np.zeros(len(wanted), ids.dtype)
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[found] == wanted, ids[found], 0)


def _advance(blocks: DataFrame, known: DataFrame, bits: int, width: int | None = None) -> DataFrame:
    """Replaces a block's numbers by those of the frequent phrases that start there, and counts longer ones.

    ``known`` has the blocks' own keys (``keys``) and their new numbers
    (``ids``). Keys are pairs of the present numbers or, with ``width``, the
    numbers of words; then ``pairs`` has the frequent pair hashes too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                lists = {c: row.column(c)[0].values.to_numpy().astype(np.uint64) for c in ("keys", "ids", "pairs")}
                numbers = _from_planes(row.column("numbers")[0].as_py())
                joined = np.ones(len(numbers), bool)  # with the next number
                if width:
                    joined[:] = False
                    places, pairs = _pair_hashes(numbers, np.frombuffer(row.column("hashes")[0].as_buffer(), np.uint32), width)
                    joined[places] = _lookup(pairs, lists["pairs"], np.ones(len(lists["pairs"]), bool))
                else:
                    numbers = _pairs(numbers)
                numbers = numbers.astype(np.uint64)
                numbers = np.where(numbers > 0, _lookup(numbers, lists["keys"], lists["ids"]), 0).astype(np.uint32)
                # A 0 goes between numbers that are not joined; one 0 is break enough.
                numbers = np.stack([numbers, np.zeros_like(numbers)], 1)[np.stack([joined | np.append(False, joined[:-1]), ~joined], 1)]
                numbers = numbers[(numbers > 0) | np.append(True, numbers[:-1] > 0)]
                longer = _pairs(numbers)
                yield pa.RecordBatch.from_arrays(
                    [row.column("block"), pa.array([_planes(numbers)], pa.binary()),
                     pa.array([_filters(scatter(longer[longer > 0]), bits)], _FILTERS)], names=["block", "numbers", "filters"])

    hashes = F.col("hashes") if width else F.lit(None).cast("binary").alias("hashes")
    pairs = F.flatten("known.pairs") if width else F.array().cast("array<bigint>")
    known = known.groupBy("block").agg(F.collect_list(F.struct(*known.drop("block").columns)).alias("known"))
    rows = blocks.select("block", "numbers", hashes).join(known, "block").select(
        "block", "numbers", "hashes", F.flatten("known.keys").alias("keys"), F.flatten("known.ids").alias("ids"), pairs.alias("pairs"))
    return rows.mapInArrow(run, "block bigint, numbers binary, filters array<struct<range:int,filter:binary>>")


def _merged(blocks: DataFrame, bits: int, least: int, width: int = 64) -> DataFrame:
    """Merges all blocks' filters of keys of ``width`` bits range by range.

    Returns the frequent phrases (``keys``, new ``ids`` and ``counts``) of
    each range, with a null ``block``, and again those of each block.
    """
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["range"].iloc[0])
        parts = [unpack_filter(data, 64 - width + bits, number) for data in rows["filter"]]
        keys, counts = (np.concatenate(part) for part in zip(*parts))
        of_entry, places, ids, totals = _number_frequent(keys, counts, least, number, bits)
        plain = lambda some: (gather(some) if width == 64 else some).view(np.int64)
        out = [(None, plain(keys[places]), ids, totals)] if len(ids) else []
        ends = np.cumsum([len(part[0]) for part in parts])
        for block, a, b in zip(rows["block"], np.append(0, ends), ends):
            hit = a + np.flatnonzero(of_entry[a:b])
            if len(hit):
                out.append((block, plain(keys[hit]), of_entry[hit], None))
        return pd.DataFrame(out, columns=["block", "keys", "ids", "counts"]).astype({"block": "Int64"})

    parts = blocks.select("block", F.explode("filters").alias("part")).select("block", "part.range", "part.filter")
    return parts.groupBy("range").applyInPandas(
        merge, "block bigint, keys array<bigint>, ids array<bigint>, counts array<bigint>")


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language, with exact counts.

    Only A-Z are lower-cased; words are what blanks and tabs separate, and no
    phrase crosses one of ``. , ; : ! ?`` or a line end. Occurrences may
    overlap. Returns lang, ``size`` (words), ``phrase``, ``a`` (its count),
    ``n`` (words of the language), ``heads`` and ``tails`` (counts of its first
    and last 1, 2, ... words) and ``whole``, the count of the most frequent
    phrase that is one word longer and holds it (null if none is frequent).
    A null text counts as empty, a null language as ``und``, and repeated
    rows count each time.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, (total // RANGE_BYTES).bit_length())
    width = max(bits + 1, (2 * total // least).bit_length())  # hashes enough that few rare pairs add up to a frequent one
    blocks = write_and_read(_numbered_blocks(docs, bits, width), "phrase-blocks")
    sizes = write_and_read(blocks.groupBy("lang").agg(F.sum("n").alias("n")), "language-words")
    merged = write_and_read(_merged_words(blocks, bits, least), "merged-words")
    pairs = write_and_read(_merged(blocks, bits, least, width), "merged-pairs").where("block is not null")
    none = F.array().cast("array<bigint>")
    known = merged.where("block is not null").select("block", "keys", "ids", none.alias("pairs")).union(
        pairs.select("block", none, none, "keys"))
    frequent = merged.where("block is null").select(F.explode(F.arrays_zip("words", "ids", "counts")).alias("p")).select(
        "p.ids", F.regexp_extract("p.words", "(?s)^(.*) ", 1).alias("lang"), F.substring_index("p.words", " ", -1).alias("words"),
        F.col("p.counts").alias("a"))
    level = frequent.select("ids", "lang", F.col("words").alias("phrase"), F.col("words").alias("last"), "a",
                            none.alias("heads"), none.alias("tails"))
    levels = []
    for size in range(1, longest + 1):
        if size < longest:
            blocks = write_and_read(_advance(blocks, known, bits, width if size == 1 else None), "phrase-blocks")
            merged = write_and_read(_merged(blocks, bits, least), "merged-phrases")
            known = merged.where("block is not null").select("block", "keys", "ids")
            found = merged.where("block is null").select(F.explode(F.arrays_zip("keys", "ids", "counts")).alias("p")).select(
                "p.ids", F.shiftrightunsigned("p.keys", 32).alias("left"), F.expr("p.keys & 4294967295").alias("right"),
                F.col("p.counts").alias("a"))
            inside = found.select(F.explode(F.array("left", "right")).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("whole"))
            levels.append(level.join(inside, "ids", "left").withColumn("size", F.lit(size)))
            left = level.select(F.col("ids").alias("left"), "lang", F.col("phrase").alias("start"), F.col("a").alias("head"), "heads")
            right = level.select(F.col("ids").alias("right"), "last", F.col("a").alias("tail"), "tails")
            level = write_and_read(found.join(left, "left").join(right, "right").select(
                "ids", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "a",
                F.array_append("heads", F.col("head")).alias("heads"), F.array_append("tails", F.col("tail")).alias("tails")), "phrases")
        else:
            levels.append(level.withColumn("whole", F.lit(None).cast("bigint")).withColumn("size", F.lit(size)))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.join(sizes, "lang").select("lang", "size", "phrase", "a", "n", "heads", "tails", "whole")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, absorbed: int = 100) -> DataFrame:
    """Each language's ``best`` phrases by how much more often their words meet than by chance.

    A phrase of ``a`` occurrences, cut in two parts that occur ``l`` and ``r``
    times among ``n`` words, scores 1000 * a * n / (l * r), rounded down; its
    weakest cut counts, the first of equal ones. A phrase is left out if a
    longer one that holds it occurs ``absorbed`` percent as often or more.
    Returns lang, ``rank`` (by score, count and phrase), phrase, a, l, r, n and
    score. See :func:`count_phrases`.
    """
    exact = lambda column: column.cast("decimal(19,0)")
    cut = lambda k: F.struct(F.element_at("heads", k).alias("l"), F.element_at("tails", F.col("size") - k).alias("r"), k.alias("k"))
    found = count_phrases(docs, least, longest).where("size > 1")
    # A longer phrase's count is no more than that of any phrase inside it, so one word more is all to look at.
    found = found.where(F.col("whole").isNull() | (100 * exact(F.col("whole")) < absorbed * exact(F.col("a"))))
    found = found.select("lang", "phrase", "a", "n", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut)).alias("cut"))
    found = found.select("lang", "phrase", "a", "n", "cut.*").withColumn(
        "score", F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    weakest = found.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
