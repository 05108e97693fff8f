"""Removal of long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would not fit any task, so the corpus is
cut where equal strings are cut alike. Among the short grams inside each
window of ``length`` bytes, the one with the least hash is the window's
anchor; equal windows have equal anchors. Consecutive windows with one
anchor form a run, and only runs whose gram occurs elsewhere go on. Runs with
wholly equal text are settled by counting. The text of the others is sent to
tasks by gram, where suffix arrays and longest previous factors tell which
of their windows occur before, or anywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.llm.blocks import lists_of, map_texts, text_blocks
from labcat.llm.suffixes import SuffixOrder
from labcat.session import write_and_read

GRAM = 64
CHUNK = 1 << 20  # windows that are hashed at once
PACK_BYTES = 1 << 20  # run text that one suffix array covers, more only for a single gram
_random = np.random.default_rng(5)
_BYTES = _random.integers(0, 1 << 63, 256, np.uint64) * 2 + 1
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """Hashes of any byte ranges of a text, from running sums."""

    def __init__(self, data: np.ndarray):
        if len(_powers[0]) < len(data) + 1:
            for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
                _powers[k] = np.cumprod(np.insert(np.full(len(data) * 2, base, np.uint64), 0, 1), dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers[0][:len(data)], out=self.sums[1:], dtype=np.uint64)

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stops] - self.sums[starts]) * _powers[1][starts])

    def all(self, length: int) -> np.ndarray:
        """Hashes of every range of ``length`` bytes, in order."""
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * _powers[1][:n])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def text_runs(text: bytes, length: int, gram: int = GRAM) -> list[np.ndarray]:
    """Runs of windows with one anchor: start, number of windows, gram hash and hash of the run's text."""
    found = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2]
    whole = np.frombuffer(text, np.uint8)
    for begin in range(0, len(whole) - length + 1, CHUNK):
        data = whole[begin:begin + CHUNK + length - 1]
        rolling = RollingHash(data)
        grams = rolling.all(gram)
        places = np.arange(len(grams), dtype=np.uint64)
        anchors = _sliding_least((grams & np.uint64(0xFFFFFFFF00000000)) | places, length - gram + 1)
        anchors = (anchors & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        counts = np.diff(starts, append=len(anchors))
        shape = (counts << 32 | (anchors[starts] - starts)).astype(np.uint64)
        found.append([starts + begin, counts, grams[anchors[starts]],
                      _mixed(rolling(starts, starts + counts - 1 + length) + shape)])
    return [np.concatenate(columns) for columns in zip(*found)]


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def each(block: pa.RecordBatch) -> pa.RecordBatch:
        texts = block.column("text").cast(pa.binary()).to_pylist()
        found = [text_runs(text, length) for text in texts]
        starts, counts, grams, contexts = (np.concatenate(columns) for columns in zip(*found))
        ids = np.repeat(block.column("doc_id").to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int32)),
             pa.array(grams.view(np.int64)), pa.array(contexts.view(np.int64))],
            names=["doc_id", "start", "windows", "gram", "context"])

    return map_texts(docs.where(F.octet_length("text") >= length), ["doc_id"], each,
                     "doc_id bigint, start int, windows int, gram bigint, context bigint")


_SPANS = "array<struct<start:int,stop:int>>"
_MATCHED = f"gram bigint, context bigint, anywhere {_SPANS}, earlier {_SPANS}"


def _ranges(flags: np.ndarray) -> list[dict]:
    """Stretches of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"start": int(a), "stop": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _match(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Which windows of some runs occur in another of them; rows of one gram are together, in corpus order."""
    sizes = rows["text"].map(len).to_numpy()
    offsets, counts = np.cumsum(sizes) - sizes, rows["windows"].to_numpy()
    firsts = np.cumsum(counts) - counts
    starts = np.repeat(offsets - firsts, counts) + np.arange(counts.sum())
    data = b"".join(rows["text"])
    order = SuffixOrder(data, starts, length)
    flags = np.zeros((2, len(data)), bool)
    flags[1, order.starts], flags[0, order.starts] = order.repeats()
    anywhere, earlier = ([_ranges(flag[a:a + n]) for a, n in zip(offsets, counts)] for flag in flags)
    return pd.DataFrame({"gram": rows["gram"], "context": rows["context"], "anywhere": anywhere, "earlier": earlier})


def _by_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Matches runs gram by gram, several grams to a suffix array."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["text"].map(len).sum()
            if size >= PACK_BYTES:
                rows = pd.concat(held, ignore_index=True)
                last = int((rows["gram"] != rows["gram"].iloc[-1]).sum())  # the last gram may go on
                if last:
                    yield from packs(rows[:last])
                held = [rows[last:]]
                size = held[0]["text"].map(len).sum()
        if held and sum(map(len, held)):
            yield from packs(pd.concat(held, ignore_index=True))

    def packs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Cuts rows between grams about every PACK_BYTES."""
        pack = (rows["text"].map(len).cumsum() // PACK_BYTES).groupby(rows["gram"]).transform("min")
        for _, part in rows.groupby(pack):
            yield _match(part.reset_index(drop=True), length)

    ordered = texts.repartition("gram").sortWithinPartitions("gram", "doc_id", "start")
    return ordered.select("gram", "context", "windows", "text").mapInPandas(run, _MATCHED)


def _by_windows(texts: DataFrame, length: int) -> DataFrame:
    """Matches the runs of very common grams window by window, so that no task needs all runs of a gram."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                rows = batch.slice(k, 2000)
                hashes = [RollingHash(np.frombuffer(text, np.uint8)).all(length) for text in rows.column("text").to_pylist()]
                kept = rows.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, lists_of(np.concatenate(hashes).view(np.int64), list(map(len, hashes)), pa.int64())],
                    names=[*kept.schema.names, "hashes"])

    hashed = write_and_read(texts.select("gram", "context", "doc_id", "start", "text").mapInArrow(
        each, "gram bigint, context bigint, doc_id bigint, start int, hashes array<bigint>"), "window-hashes")
    windows = hashed.select("gram", "context", F.struct("doc_id", "start").alias("run"),
                            F.posexplode("hashes").alias("place", "hash"))
    twice = windows.groupBy("gram", "hash").agg(F.count("*").alias("n"), F.min("run").alias("first")).where("n > 1")
    found = windows.join(twice, ["gram", "hash"]).select("gram", "context", F.struct(
        F.col("place").alias("start"), (F.col("place") + 1).alias("stop")).alias("span"), (F.col("run") != F.col("first")).alias("later"))
    return found.groupBy("gram", "context").agg(
        F.collect_list("span").alias("anywhere"), F.collect_list(F.when(F.col("later"), F.col("span"))).alias("earlier"))


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = True,
                   most_runs: int | None = None) -> DataFrame:
    """Byte spans (doc_id, ``spans``: start, stop) covered by strings of ``length`` bytes that occur elsewhere.

    With ``keep_first`` the first occurrence of a string (by doc_id and
    position) is no reason to remove it; without, every occurrence counts.
    Matches overlap freely, may lie in one document, and never cross
    documents. Only documents with spans are returned. Null, empty and
    shorter texts have none; rows that repeat a doc_id share its spans.
    Grams with more than ``most_runs`` different runs (by default, more than
    one suffix array is meant to hold) are matched by window hashes, with the
    same result.
    """
    most_runs = PACK_BYTES // (2 * length) if most_runs is None else most_runs
    runs = _runs(docs, length)
    # Written first, so that the join below can split a gram that very many documents have.
    common = write_and_read(runs.groupBy("gram").count().where("count > 1").select("gram"), "repeated-grams")
    runs = write_and_read(runs.join(common, "gram", "left_semi"), "repeated-runs")
    key = ["gram", "context"]
    contexts = write_and_read(runs.groupBy(*key).agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("first")), "run-contexts")
    open_grams = contexts.groupBy("gram").agg(F.count("*").alias("runs")).where("runs > 1")

    wanted = contexts.join(open_grams, "gram").select("first.doc_id", F.struct(
        "first.start", "first.windows", *key, "runs").alias("run")).groupBy("doc_id").agg(F.collect_list("run").alias("wanted"))
    cut = docs.select("doc_id", F.col("text").cast("binary").alias("data")).join(wanted, "doc_id").select(
        "doc_id", F.explode(F.transform("wanted", lambda run: F.struct(
            run["gram"].alias("gram"), run["context"].alias("context"), run["runs"].alias("runs"),
            run["start"].alias("start"), run["windows"].alias("windows"),
            F.substring(F.col("data"), run["start"] + 1, run["windows"] + (length - 1)).alias("text")))).alias("run"))
    texts = write_and_read(cut.select("doc_id", "run.*"), "run-texts")
    matched = _by_suffixes(texts.where(F.col("runs") <= most_runs), length).union(
        _by_windows(texts.where(F.col("runs") > most_runs), length))

    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("windows").alias("stop")))
    settled = F.struct("doc_id", "start", "windows") != F.col("first") if keep_first else F.col("n") > 1
    # Written, so that the join can split a context that very many documents have.
    verdicts = write_and_read(contexts.join(matched, key, "left").where("n > 1 or size(anywhere) > 0"), "run-verdicts")
    spans = runs.join(verdicts, key).select("doc_id", "start", F.when(settled, whole).otherwise(
        F.col("earlier" if keep_first else "anywhere")).alias("places")).where("size(places) > 0")
    spans = spans.select("doc_id", F.transform("places", lambda place: F.struct(
        (F.col("start") + place["start"]).alias("start"), (F.col("start") + place["stop"] + (length - 1)).alias("stop")
    )).alias("spans"))
    return spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")).mapInPandas(
        _merged, f"doc_id bigint, spans {_SPANS}")


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins spans that overlap or touch."""
    for batch in batches:
        batch["spans"] = [merge_spans([(span["start"], span["stop"]) for span in spans]) for spans in batch["spans"]]
        yield batch


def merge_spans(spans: list[tuple[int, int]]) -> list[dict]:
    merged: list[dict] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], stop)
        else:
            merged.append({"start": start, "stop": stop})
    return merged


def cut_spans(text: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    """The text without the spans; with ``whole_characters`` a character that is only partly inside one stays."""
    pieces, at = [], 0
    inside = lambda k: k < len(text) and text[k] & 0xC0 == 0x80  # not a character's first byte
    for span in spans or ():
        start, stop = span["start"], span["stop"]
        while whole_characters and inside(start):
            start += 1
        while whole_characters and inside(stop):
            stop -= 1
        pieces.append(text[at:start])
        at = max(start, stop)
    return b"".join([*pieces, text[at:]])


def without_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True, whole_characters: bool = True,
                    keep: list[str] | None = None) -> DataFrame:
    """Every document with its repeated byte strings cut out.

    Returns doc_id, the ``keep`` columns, ``kept`` (the remaining bytes),
    ``n_bytes`` before, and ``n_removed`` and ``n_spans``, which are measured
    before characters are made whole. See :func:`repeated_spans`.
    """
    keep, kinds = ["doc_id", *(keep or [])], dict(docs.dtypes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            spans = block.column("repeated_spans").to_pylist()
            texts = block.column("text").cast(pa.binary()).to_pylist()
            kept = [cut_spans(text, found, whole_characters) for text, found in zip(texts, spans)]
            removed = [sum(span["stop"] - span["start"] for span in found or ()) for found in spans]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(kept, pa.binary()), pa.array(map(len, texts), pa.int64()),
                 pa.array(removed, pa.int64()), pa.array([len(found or ()) for found in spans], pa.int64())],
                names=[*keep, "kept", "n_bytes", "n_removed", "n_spans"])

    found = repeated_spans(docs, length, keep_first).withColumnRenamed("spans", "repeated_spans")
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text")).join(found, "doc_id", "left")
    return rows.mapInArrow(cut, ", ".join(f"`{c}` {kinds[c]}" for c in keep)
                           + ", kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
