"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document's statistics become a vector on log scales. For every language
and source, concentration steps find the location and covariance of the
three quarters of documents that lie closest together (the minimum
covariance determinant), so junk does not stretch the estimate that judges
it. The fewer documents a source has, the more the estimate of its language
counts, and for a rare language that of all documents. A document is rejected when its squared Mahalanobis distance exceeds a
chi-squared quantile.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.llm.text_statistics import document_statistics
from labcat.session import write_and_read

# Each transformed statistic and the spread that is always taken as usual: it is added to the estimated
# spread, so that a single repeated line or symbol in an otherwise uniform source rejects nothing.
# Fifty average words are mixed in, which keeps the ratios of short texts steady.
_WORDS = "(n_words + 50)"
FEATURES = {
    "word_length": (f"ln((word_chars + 250) / {_WORDS})", 0.1),
    "symbols": (f"ln(1 + 20 * n_symbols / {_WORDS})", 0.3),
    "duplicate_lines": ("ln(1 + 20 * n_dup_lines / (n_lines + 10))", 0.5),
    "repeated_words": (f"ln(1 + 5 * n_repeat_words / {_WORDS})", 0.4),
    "capitals": (f"ln(1 + n_capitals / {_WORDS})", 0.15),
    "exclamations": (f"ln(1 + 5 * n_exclaims / {_WORDS})", 0.2),
}
NAMES = list(FEATURES)
SPREADS = np.array([spread for _, spread in FEATURES.values()])
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i, len(NAMES))]
ALL = "*"  # the cell that holds every document


def chi_squared_quantile(p: float, degrees: int) -> float:
    """The Wilson-Hilferty approximation, good to a few parts in a thousand here."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(p) * spread ** 0.5) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance from the columns ``centre`` and ``precision`` (upper triangle, row by row)."""
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(NAMES)]
    return sum((F.col("precision")[k] * off[i] * off[j] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)),
               F.lit(0.0))


def _with_precision(batches):
    """Turns each cell's covariance into its regularised inverse."""
    for cells in batches:
        inverses = []
        for upper in cells["covariance"]:
            full = np.zeros((len(NAMES), len(NAMES)))
            for value, (i, j) in zip(upper, PAIRS):
                full[i, j] = full[j, i] = value
            inverse = np.linalg.inv(full + np.diag(SPREADS ** 2))
            inverses.append([float(inverse[i, j]) for i, j in PAIRS])
        cells["precision"] = inverses
        yield cells


_CELLS = "cell string, centre array<double>, covariance array<double>, precision array<double>"


def _shrunk(cells: DataFrame, parent: str, rows: int, apart: bool) -> DataFrame:
    """Mixes each cell's estimate, of ``n`` documents, with its parent's as if that stood for ``rows`` documents.

    A cell without documents takes its parent's. ``apart`` adds the spread
    between the two centres, for cells that may rightly differ from their parent.
    """
    n = F.coalesce("n", F.lit(0))
    share = n / (n + rows)

    def mixed(name: str) -> Column:
        both = F.zip_with(name, f"{parent}_{name}", lambda own, other: own * share + other * (1 - share))
        return F.coalesce(both, F.col(f"{parent}_{name}"))

    off = [F.col("centre")[i] - F.col(f"{parent}_centre")[i] for i in range(len(NAMES))]
    between = F.array(*(F.coalesce(share * (1 - share) * off[i] * off[j], F.lit(0.0)) if apart else F.lit(0.0)
                        for i, j in PAIRS))
    return cells.select("cell", mixed("centre").alias("centre"), F.zip_with(
        mixed("covariance"), between, lambda a, b: a + b).alias("covariance"))


def _estimate(rows: DataFrame, share: float, steps: int) -> DataFrame:
    """Centre and precision of the closest ``share`` of each cell's rows.

    What joins the rows by cell is written first: its size is then known, so
    a small table is broadcast and the rows of a large cell stay where they are.
    """
    quartiles = rows.groupBy("cell").agg(*(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name)
                                           for name in NAMES))
    start = quartiles.select("cell", F.array(*(F.col(name)[1] for name in NAMES)).alias("centre"), F.array(*(
        F.pow((F.col(NAMES[i])[2] - F.col(NAMES[i])[0]) / 1.349, 2) if i == j else F.lit(0.0) for i, j in PAIRS
    )).alias("covariance"))
    cells = write_and_read(start.mapInPandas(_with_precision, _CELLS), "outlier-cells")
    for _ in range(steps):
        measured = rows.join(cells, "cell").withColumn("distance", _distance())
        limits = write_and_read(measured.groupBy("cell").agg(
            F.percentile_approx("distance", share, 1000).alias("limit")), "outlier-limits")
        closest = measured.join(limits, "cell").where("distance <= limit")
        moments = closest.groupBy("cell").agg(F.array(*map(F.avg, NAMES)).alias("centre"), F.array(*(
            F.covar_pop(NAMES[i], NAMES[j]) for i, j in PAIRS)).alias("covariance"))
        cells = write_and_read(moments.mapInPandas(_with_precision, _CELLS), "outlier-cells")
    return cells


def quality_verdicts(docs: DataFrame, least_words: int = 20, most_repeated: float = 0.3, share: float = 0.75,
                     steps: int = 4, confidence: float = 0.999, least_rows: int = 50) -> DataFrame:
    """One row for each document: its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` of them in windows that the text repeats; null and
    empty texts fail so. A source's estimate is mixed with its language's as if
    that stood for ``least_rows`` documents, and a language's likewise with that
    of all documents. Null languages and sources are read as empty. Repeated
    rows each get the same verdict.
    """
    counts = document_statistics(docs, ["lang", "source"])
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counts = write_and_read(counts.withColumn("base_failed", failed), "document-statistics")
    language = F.concat_ws("/", F.lit("of"), F.coalesce("lang", F.lit("")))
    own = F.concat_ws("/", F.lit("in"), F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")))
    rows = counts.select("*", own.alias("cell"), language.alias("language"), *(
        F.expr(e).alias(name) for name, (e, _) in FEATURES.items()))
    learned = rows.where(~F.col("base_failed")).select(
        F.explode(F.array("cell", "language", F.lit(ALL))).alias("cell"), *NAMES)
    found = _estimate(learned, share, steps).drop("precision").join(
        learned.groupBy("cell").agg(F.count("*").alias("n")), "cell")
    found = write_and_read(found, "outlier-estimates")
    whole = found.where(F.col("cell") == ALL).select(F.col("centre").alias("all_centre"), F.col("covariance").alias(
        "all_covariance"))
    places = write_and_read(rows.select("cell", "language").distinct(), "outlier-places")
    languages = places.select(F.col("language").alias("cell")).distinct().join(found, "cell", "left").crossJoin(whole)
    languages = _shrunk(languages, "all", least_rows, apart=True).toDF("language", "language_centre", "language_covariance")
    cells = _shrunk(places.join(found, "cell", "left").join(languages, "language"), "language", least_rows, apart=False)
    cells = write_and_read(cells.mapInPandas(_with_precision, _CELLS), "outlier-cells")
    limit = chi_squared_quantile(confidence, len(NAMES))
    judged = rows.join(cells, "cell", "left").withColumn("distance", _distance())
    return judged.select(*counts.columns, "distance", (
        ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"))
