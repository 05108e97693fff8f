"""A kernel quality classifier over document statistics.

Random Fourier features approximate a Gaussian kernel, so ridge regression
on them bends like a kernel machine but is fitted from sums: every task adds
up the normal equations of the rows it reads, and only the summed matrix
reaches the driver. Isotonic calibration on rows that the fit left out turns
the raw scores into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.llm.text_statistics import document_statistics
from labcat.session import write_and_read

# What a score may see: ratios and sizes of the text itself.
INPUTS = {
    "size": "ln(1 + n_words)",
    "word_length": "ln((word_chars + 50) / (n_words + 10))",
    "symbols": "ln(1 + 20 * n_symbols / (n_words + 10))",
    "exclamations": "ln(1 + 20 * n_exclaims / (n_words + 10))",
    "capitals": "ln(1 + 5 * n_capitals / (n_words + 10))",
    "digits": "ln(1 + 5 * n_digits / (n_words + 10))",
    "stops": "ln(1 + 5 * n_stops / (n_words + 10))",
    "duplicate_lines": "n_dup_lines / (n_lines + 1)",
    "repeated_words": "n_repeat_words / (n_words + 10)",
    "variety": "(n_distinct_words + 10) / (n_words + 10)",
    "line_length": "ln(1 + n_words / (n_lines + 1))",
}


@dataclass(frozen=True)
class RandomFeatures:
    """Cosines of random projections of the standardised inputs, and a constant."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])


@dataclass(frozen=True)
class QualityModel:
    features: RandomFeatures
    weights: np.ndarray
    knots: np.ndarray  # raw scores, ascending
    shares: np.ndarray  # calibrated score at each knot

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.knots, self.shares)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` (pool adjacent violators)."""
    pools: list[list[float]] = []  # mean, weight, members
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean, weight, members = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + mean * weight) / (last[1] + weight), last[1] + weight, last[2] + members]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _normal_equations(rows: DataFrame, features: RandomFeatures) -> np.ndarray:
    """The summed products of features with features and, in the last column, with the label."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            z = features(batch[list(INPUTS)].to_numpy())
            total = total + z.T @ np.column_stack([z, batch["label"].to_numpy()])
        if not isinstance(total, float):
            yield pd.DataFrame({"i": np.arange(len(total)), "products": list(total)})

    def add(row: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": row["i"].iloc[:1], "products": [np.sum(np.stack(row["products"]), 0)]})

    kind = "i int, products array<double>"
    summed = rows.mapInPandas(partial, kind).groupBy("i").applyInPandas(add, kind).orderBy("i").collect()
    return np.array([row.products for row in summed])


def fit_quality(rows: DataFrame, calibrate: Column, width: int = 256, ridge: float = 1e-3, bandwidth: float = 4.0,
                bins: int = 200, seed: int = 0) -> QualityModel | None:
    """Fits on rows (INPUTS, ``label`` 0 or 1); those where ``calibrate`` is true set the calibration only.

    Returns None when there is no row to fit or to calibrate on.
    """
    moments = rows.agg(*(f(name) for name in INPUTS for f in (F.avg, F.stddev_pop))).first()
    if moments[0] is None:
        return None
    random = np.random.default_rng(seed)
    spread = np.array(moments[1::2])
    features = RandomFeatures(np.array(moments[::2]), np.where(spread > 1e-9, spread, 1.0),
                              random.normal(0, 1 / bandwidth, (len(INPUTS), width)),
                              random.uniform(0, 2 * np.pi, width))
    sums = _normal_equations(rows.where(~calibrate), features)
    if not len(sums):
        return None
    n = sums[-1, -2]  # the constant's product with itself
    weights = np.linalg.solve(sums[:, :-1] + ridge * n * np.eye(len(sums)), sums[:, -1])
    raw = QualityModel(features, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"raw": raw.raw(batch[list(INPUTS)].to_numpy()), "label": batch["label"]})

    scored = rows.where(calibrate).mapInPandas(held, "raw double, label double")
    edges = scored.agg(F.percentile_approx("raw", [k / bins for k in range(1, bins)], 10_000)).first()[0]
    if edges is None:
        return None
    bin_of = F.aggregate(F.lit(sorted(set(edges))), F.lit(0), lambda n, edge: n + (F.col("raw") > edge).cast("int"))
    found = (scored.groupBy(bin_of.alias("bin")).agg(F.avg("raw"), F.avg("label"), F.count("*")).orderBy("bin")
             .toPandas().to_numpy(float))
    return QualityModel(features, weights, found[:, 1], np.clip(isotonic(found[:, 2], found[:, 3]), 0, 1))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, calibrate: Column,
                  threshold: float = 0.7) -> DataFrame:
    """Scores every document (doc_id, score 0 to 1, predicted 0 or 1) by a model of the labelled ones.

    ``labels`` has doc_id and ``label`` (null labels are passed over);
    ``learn`` and ``calibrate`` are conditions on doc_id. Null and empty
    texts are scored by their zero counts. Without a usable label every
    score is 0.5.
    """
    counts = document_statistics(docs)
    inputs = write_and_read(counts.select("doc_id", *(F.expr(e).alias(name) for name, e in INPUTS.items())),
                            "quality-inputs")
    known = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    rows = write_and_read(inputs.where(learn).join(known, "doc_id"), "quality-labelled")
    model = fit_quality(rows, calibrate)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.score(batch[list(INPUTS)].to_numpy()) if model else np.full(len(batch), 0.5)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores,
                                "predicted": (scores >= threshold).astype(np.int32)})

    return inputs.mapInPandas(score, "doc_id bigint, score double, predicted int")
