"""Stretches of text in which the same few words repeat over and over.

A run is a stretch whose words equal the words one period further on, for at
least ``TURNS`` periods. Long periods are found scale by scale. At a scale of
``g`` words, every stretch of ``g`` words has a hash, and the least hash of
each window of hashes is marked. Inside a run with a period of more than g/2
and up to g words, all hashes of one period differ, so the marks repeat
exactly one period apart: two marks in a row with equal hashes seed a run,
which is extended word by word. The shortest periods are found by comparing
the text with itself, shifted by one to eight words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.llm.blocks import map_texts

TURNS = 4  # periods that a run has at least
LEAST_WORDS = 6
SHORT = 8  # periods up to this are found by shifting; the first scale is twice as long
_LOW = np.uint64(0xFFFFFFFF)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of stretches of twice ``size`` words, from those of ``size`` words."""
    return _mixed(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least value of some ``width`` values in a row, the leftmost of equal ones."""
    keys = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:  # least of the next `reach` values, doubled until the window is covered
        step = min(reach, width - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach += step
    places = (keys & _LOW).astype(np.int64)
    return places[np.flatnonzero(np.diff(places, prepend=-1))]


def _extended(words: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``place`` whose words equal those one period on, as its start and stop."""
    ends = []
    for step in (-1, 1):
        at, width = place, 64
        while True:
            if step > 0:
                near, far = words[at:at + width], words[at + period:at + period + width]
                near = near[:len(far)]
            else:
                low = max(0, at - width)
                near, far = words[low:at][::-1], words[low + period:at + period][::-1]
            differ = np.flatnonzero(near != far)
            at += step * int(differ[0] if len(differ) else len(near))
            if len(differ) or len(near) < width:
                break
            width *= 2
        ends.append(at)
    return ends[0], ends[1] + period


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word numbers, as (start, length, period), by start and period.

    A run has its smallest period and is as long as that period goes on.
    ``longest`` is the length of the longest stretch that can hold a run, by
    default all words.
    """
    longest = len(words) if longest is None else longest
    found: dict[tuple[int, int], int] = {}

    def keep(start: int, stop: int, period: int) -> None:
        if stop - start >= max(LEAST_WORDS, TURNS * period):
            found[start, stop] = min(period, found.get((start, stop), period))

    for period in range(1, min(SHORT, longest // TURNS) + 1):
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, stops = edges[::2], edges[1::2] + period
        for k in np.flatnonzero(stops - starts >= max(LEAST_WORDS, TURNS * period)):
            keep(int(starts[k]), int(stops[k]), period)

    size, hashes = 1, _mixed(words.astype(np.uint64) + np.uint64(1))
    while TURNS * (size // 2 + 1) <= longest:
        if size > SHORT:
            marks = _window_minima(hashes, size // 2)
            marks = marks[np.lexsort((marks, hashes[marks]))]
            apart = np.diff(marks)
            seeds = np.flatnonzero((hashes[marks[1:]] == hashes[marks[:-1]]) & (apart > size // 2) & (apart <= size))
            done: dict[int, int] = {}  # end of the last stretch seen, by period
            for place, period in sorted(zip(marks[seeds].tolist(), apart[seeds].tolist())):
                if place >= done.get(period, 0):
                    start, stop = _extended(words, place, period)
                    done[period] = stop - period
                    keep(start, stop, period)
        if len(hashes) <= size:
            break
        hashes = _doubled(hashes, size)
        size *= 2
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by single spaces: of each run its first period stays."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    if not runs:
        return b" ".join(words)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def runs_by_text(texts: list[bytes]) -> tuple[list[list[bytes]], list[list[tuple[int, int, int]]]]:
    """Words and runs of each text. All texts are searched as one sequence, with a number of its own after each."""
    known: dict[bytes, int] = {}
    split = [text.split() for text in texts]
    ids, begins, at = [], [], 0
    for k, words in enumerate(split):
        begins.append(at)
        ids.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
        ids.append(np.array([-2 - k]))  # equals no other, so no run spans it
        at += len(words) + 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = find_runs(np.concatenate(ids), max(map(len, split))) if texts else []
    for (start, length, period), k in zip(found, np.searchsorted(begins, [run[0] for run in found], "right") - 1):
        runs[k].append((start - begins[k], length, period))
    return split, runs


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words, and its text with each run cut to its first period.

    Words are runs of bytes other than ASCII white space, numbered from 0.
    Returns doc_id, ``runs`` (start, length and period in words, by start and
    period) and ``collapsed`` (UTF-8 bytes, words joined by one space). Null,
    empty and short texts have no runs; rows that repeat a doc_id are judged
    one by one, and other columns are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def each(block: pa.RecordBatch) -> pa.RecordBatch:
        words, runs = runs_by_text(block.column("text").cast(pa.binary()).to_pylist())
        as_rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(as_rows, pa.list_(run_type)),
             pa.array(map(collapsed, words, runs), pa.binary())], names=["doc_id", "runs", "collapsed"])

    return map_texts(docs, ["doc_id"], each,
                     f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary")


def run_summaries(found: DataFrame) -> DataFrame:
    """The longest run of each row of :func:`periodic_runs`, and digests that tell whether anything changed.

    Of equally long runs the first counts, then the one with the shorter
    period; without runs its columns are null. ``exponent_milli`` is how often
    the period fits into the run, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
