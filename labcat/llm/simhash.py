"""Near duplicates by SimHash fingerprints that differ in a few bits.

The search follows the generalised pigeonhole principle. Correlated bits are
grouped into parts. If two fingerprints differ in at most k bits, then for
any thresholds t of the parts with sum(t + 1) = k + 1 some part differs in
at most its own t bits. Dynamic programming sets the thresholds so that the
estimated work is least: wide or varied parts are probed with flipped bits,
and parts that many fingerprints share may be left out. Candidates are
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.llm.blocks import map_texts
from labcat.llm.components import connected_components
from labcat.session import write_and_read

BITS = 64


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text's shingles: a bit is set if more than half of their hashes set it.

    Words are split at ASCII white space and compared in ASCII lower case. A
    text of fewer words is one shingle; a text without words is zero.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], ">u8")
    counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and ``fingerprint`` (64 bits as a signed number) of every whole text; null texts have no words."""
    def each(block: pa.RecordBatch) -> pa.RecordBatch:
        made = [fingerprint(text, shingle) for text in block.column("text").cast(pa.binary()).to_pylist()]
        return pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(np.array(made, np.uint64).view(np.int64))],
                                          names=["doc_id", "fingerprint"])

    return map_texts(docs, ["doc_id"], each, "doc_id bigint, fingerprint bigint")


def _set_together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints set both of two bits, for all pairs of bits."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": total.ravel()})

    summed = prints.select("fingerprint").mapInPandas(count, "pair int, n double").groupBy("pair").agg(F.sum("n"))
    return summed.toPandas().sort_values("pair").to_numpy()[:, 1].reshape(BITS, BITS)


def group_bits(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Splits the bits into parts of near-equal width, each grown from the bit most correlated with it."""
    share = np.diag(together) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(together / total - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(left, key=lambda b: (alike[b, list(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def closeness(shares: np.ndarray, most: int) -> list[float]:
    """How many times more pairs differ in at most 0, 1, ... ``most`` bits than in none, for independent bits."""
    ways = [1.0] + [0.0] * most
    for share in shares:
        differ = 2 * share * (1 - share)
        for k in range(most, 0, -1):
            ways[k] += ways[k - 1] * differ / (1 - differ)
    return np.cumsum(ways).tolist()


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds (-1: not probed) with sum(t + 1) = distance + 1 and the least sum of ``costs[part][t]``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, distance - spent + 1):
                option = cost + (part[t] if t >= 0 else 0.0), [*chosen, t]
                if spent + t + 1 not in grown or option < grown[spent + t + 1]:
                    grown[spent + t + 1] = option
        best = grown
    return best[distance + 1]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> Column:
    """All ways to flip at most ``most`` of the bits, as masks."""
    return F.array(*(F.lit(_mask(c)).cast("bigint") for k in range(most + 1) for c in combinations(bits, k)))


def plan_probes(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe and their thresholds, from counts over all fingerprints."""
    total = prints.count()
    together = _set_together(prints)
    layouts = [group_bits(together, total, parts) for parts in range(distance // 2 + 1, distance + 2)]
    parts = [part for layout in layouts for part in layout]
    keys = F.explode(F.array(*(F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(
        F.lit(_mask(part)).cast("bigint")).alias("key")) for k, part in enumerate(parts))))
    sizes = prints.select(keys.alias("at")).groupBy("at").count().groupBy("at.part").agg(
        F.sum(F.col("count") * (F.col("count") - 1.0) / 2).alias("pairs"))
    pairs = {row.part: row.pairs for row in sizes.collect()}
    costs = {k: [(pairs[k] + 1) * grown + total * sum(comb(len(part), j) for j in range(t + 1))
                 for t, grown in enumerate(closeness(np.diag(together)[part] / total, distance))]
             for k, part in enumerate(parts)}
    options, first = [], 0
    for layout in layouts:
        cost, thresholds = allocate([costs[first + k] for k in range(len(layout))], distance)
        options.append((cost, [(part, t) for part, t in zip(layout, thresholds) if t >= 0]))
        first += len(layout)
    return min(options, key=lambda option: option[0])[1]


def _by_midpoints(prints: DataFrame, distance: int) -> DataFrame:
    """Links fingerprints through the points between them, without comparing pairs.

    Two fingerprints differ in at most ``distance`` bits exactly when some
    point is within half of it (rounded down) from one and half (rounded up)
    from the other. Few fingerprints can lie so close to one point, and
    linking each to the least one on the other side joins them all.
    """
    near, far = distance // 2, distance - distance // 2
    around = lambda radius: F.explode(F.transform(_flips(list(range(BITS)), radius),
                                                  lambda m: F.col("fingerprint").bitwiseXOR(m)))
    points = prints.select("doc_id", around(far).alias("point"), F.lit(False).alias("near")).union(
        prints.select("doc_id", around(near).alias("point"), F.lit(True).alias("near")))
    met = points.groupBy("point").agg(
        F.min(F.when(F.col("near"), F.col("doc_id"))).alias("least_near"),
        F.min(F.when(~F.col("near"), F.col("doc_id"))).alias("least_far"),
        F.collect_list(F.struct("doc_id", "near")).alias("members")).where("least_near is not null and size(members) > 2")
    return met.select(F.explode("members").alias("m"), "least_near", "least_far").select(
        F.col("m.doc_id").alias("a"), F.when(F.col("m.near"), F.col("least_far")).otherwise(F.col("least_near")).alias("b")
    ).where("a != b").distinct()


def near_links(prints: DataFrame, distance: int = 2, bucket_rows: int = 50) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``distance`` bits of each other.

    ``prints`` has one row for each distinct fingerprint, with a doc_id.
    Buckets of up to ``bucket_rows`` fingerprints give candidate pairs;
    fingerprints that meet in a larger one are linked by midpoints, which is
    exact too and grows in proportion to them.
    """
    if not prints.limit(1).count():
        return prints.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))
    plan = plan_probes(prints, distance)

    def keyed(flipped: bool) -> DataFrame:
        rows = []
        for k, (part, threshold) in enumerate(plan):
            own = F.col("fingerprint").bitwiseAND(F.lit(_mask(part)).cast("bigint"))
            keys = F.explode(F.transform(_flips(part, threshold), lambda m, own=own: own.bitwiseXOR(m)))
            rows.append(prints.select(F.lit(k).alias("part"), (keys if flipped and threshold else own).alias("key"),
                                      "fingerprint", "doc_id"))
        return reduce(DataFrame.union, rows)

    index, probes = keyed(False), keyed(True)
    full = write_and_read(index.groupBy("part", "key").count().where(F.col("count") > bucket_rows).select("part", "key"),
                          "full-buckets")
    at = ["part", "key"]
    other = probes.select(*at, F.col("fingerprint").alias("other"), F.col("doc_id").alias("b"))
    pairs = index.join(full, at, "left_anti").join(other, at).where(
        (F.col("fingerprint") < F.col("other"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance)).select(
        F.col("doc_id").alias("a"), "b")
    crowded = probes.join(full, at, "left_semi").select("fingerprint", "doc_id").distinct()
    return pairs.union(_by_midpoints(write_and_read(crowded, "crowded-fingerprints"), distance))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, ``fingerprint`` and ``component_id``, the least doc_id that links lead to, for every document.

    Documents link when their fingerprints differ in at most ``distance``
    bits; equal fingerprints are searched for once. Null and empty texts
    have fingerprint zero and link like any other.
    """
    prints = write_and_read(fingerprints(docs, shingle), "fingerprints")
    distinct = write_and_read(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    components = connected_components(near_links(distinct, distance))
    labels = distinct.join(components, distinct["doc_id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
