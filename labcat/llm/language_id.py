"""Language of whole texts: first the family, then the language within it.

A text is described by the frequencies of its letter trigrams. A naive Bayes
model picks the language family, whose members share much vocabulary and are
easily confused; a linear support vector machine for each pair of its
languages then votes for one of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.llm.blocks import map_texts
from labcat.session import write_and_read

FEATURES = 4096  # places that trigrams are hashed to
SAMPLE = 1000  # documents of a language, about, that the models learn from
ROWS = 512  # texts described at once
PART = 1 << 20  # bytes of a text whose trigrams are hashed at once
UNKNOWN = "und"
# Languages by family, as ISO 639-1 codes. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "semitic": "ar he mt",
}
_FAMILY = {language: family for family, members in FAMILIES.items() for language in members.split()}
# Letters of ASCII in lower case, its other characters as spaces, and all other bytes as they are.
_LETTERS = bytes(b | 32 if 65 <= b & 0xDF <= 90 else 32 if b < 128 else b for b in range(256))


def family_of(language: str) -> str:
    return _FAMILY.get(language.lower().replace("_", "-").split("-")[0], language)


def trigram_weights(texts: list[bytes]) -> np.ndarray:
    """For each text the square roots of its trigrams' frequencies, a row of length 1 (0 without letters)."""
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(rows, texts):
        counts = np.zeros(FEATURES, np.int64)
        padded = b" " + text.translate(_LETTERS) + b" "
        for at in range(0, len(text), PART):
            data = np.frombuffer(padded, np.uint8)[at:at + PART + 2].astype(np.uint32)
            grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            grams = grams[grams != 0x202020] * np.uint32(0x9E3779B1)
            counts += np.bincount(grams >> np.uint32(20), minlength=FEATURES)
        row[:] = np.sqrt(counts / max(1, counts.sum()))
    return rows


def separating_weights(rows: np.ndarray, sides: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights and, last, the offset of a linear support vector machine with squared hinge loss.

    ``sides`` are 1 or -1. Newton steps on the rows inside the margin, until
    these stay the same.
    """
    products = (rows @ rows.T + 1).astype(np.float64)
    inside = np.ones(len(rows), bool)
    for _ in range(50):
        shares = np.zeros(len(rows))
        picked = np.flatnonzero(inside)
        shares[picked] = np.linalg.solve(products[np.ix_(picked, picked)] + ridge * np.eye(len(picked)), sides[picked])
        now = sides * (products @ shares) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return np.append(shares @ rows, shares.sum())


class LanguageModel:
    """Predicts languages from trigram weights."""

    def __init__(self, frequencies: dict[str, np.ndarray], pairs: dict[tuple[str, str], np.ndarray]):
        self.families: dict[str, list[str]] = {}
        for language in sorted(frequencies):
            self.families.setdefault(family_of(language), []).append(language)
        chances = [np.mean([frequencies[m] for m in members], 0) + 1e-6 for members in self.families.values()]
        self.chances = np.log(np.array(chances) / np.sum(chances, 1, keepdims=True)).T
        self.pairs = pairs

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, and how sure it is: the family's probability times the closest duel's."""
        # Trigrams overlap and depend on each other, so a text counts as 30 independent ones however long it is.
        likely = 30 * (rows.astype(np.float64) ** 2 @ self.chances)
        likely = np.exp(likely - likely.max(1, keepdims=True))
        likely /= likely.sum(1, keepdims=True)
        family = likely.argmax(1)
        languages, scores = np.empty(len(rows), object), likely.max(1)
        for k, members in enumerate(self.families.values()):
            mine = np.flatnonzero(family == k)
            wins, closest = np.zeros((2, len(mine), len(members)))
            closest += 1
            for a, b in combinations(range(len(members)), 2):
                weights = self.pairs[members[a], members[b]]
                first = 1 / (1 + np.exp(-3 * (rows[mine] @ weights[:-1] + weights[-1])))
                for language, chance in ((a, first), (b, 1 - first)):
                    wins[:, language] += (chance > 0.5) + chance / len(members) ** 2  # the sum of chances settles ties
                    closest[:, language] = np.minimum(closest[:, language], chance)
            best = wins.argmax(1)
            languages[mine] = np.array(members, object)[best]
            scores[mine] *= closest[np.arange(len(mine)), best]
        return languages, scores


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fits the model on about ``sample`` rows (``text``, ``lang``) of each language, chosen by a hash of the text.

    What reaches the driver is one row of weights for each language and each
    pair of languages in a family. Without labelled texts there is no model.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = write_and_read(labelled.groupBy("lang").count(), "language-sizes")
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    chosen = labelled.join(sizes, "lang").where(chance < F.lit(float(sample)) / F.col("count"))

    def each(block: pa.RecordBatch) -> pa.RecordBatch:
        texts = block.column("text").cast(pa.binary()).to_pylist()
        packed = [row.tobytes() for k in range(0, len(texts), ROWS) for row in trigram_weights(texts[k:k + ROWS])]
        return pa.RecordBatch.from_arrays([block.column("lang"), pa.array(packed, pa.binary())], names=["lang", "weights"])

    rows = write_and_read(map_texts(chosen, ["lang"], each, "lang string, weights binary"), "language-sample")
    languages = sorted(row.lang for row in sizes.select("lang").collect())
    if not languages:
        return None
    duels = [(a, b) for a, b in combinations(languages, 2) if family_of(a) == family_of(b)]
    duels += [(language, language) for language in languages]  # one language alone: its mean frequencies
    by_language = rows.sparkSession.createDataFrame(
        [(side, a, b) for a, b in duels for side in {a, b}], "lang string, first string, second string")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.frombuffer(b"".join(group["weights"]), np.float32).reshape(len(group), FEATURES)
        first, second = group["first"].iloc[0], group["second"].iloc[0]
        if first == second:
            fitted = (vectors.astype(np.float64) ** 2).mean(0)
        else:
            fitted = separating_weights(vectors, np.where(group["lang"] == first, 1.0, -1.0))
        return pd.DataFrame({"first": [first], "second": [second], "fitted": [fitted.astype("<f8").tobytes()]})

    fitted = {(row.first, row.second): np.frombuffer(row.fitted, "<f8") for row in rows.join(by_language, "lang").groupBy(
        "first", "second").applyInPandas(fit, "first string, second string, fitted binary").toLocalIterator()}
    return LanguageModel({a: f for (a, b), f in fitted.items() if a == b}, {k: f for k, f in fitted.items() if k[0] != k[1]})


def identify_languages(docs: DataFrame, learn: Column, sample: int = SAMPLE) -> DataFrame:
    """The language of every document, learned from the rows where ``learn`` holds and ``lang`` is known.

    Returns doc_id, ``lang_pred`` and ``score`` (0 to 1). A text that is null
    or has no letter is ``und`` with score 0, and so are all texts if there is
    nothing to learn from. Rows that repeat a doc_id are judged one by one.
    """
    model = learn_languages(docs.where(learn), sample)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(block: pa.RecordBatch) -> pa.RecordBatch:
        texts = block.column("text").cast(pa.binary()).to_pylist()
        found = [shared.value.predict(trigram_weights(texts[k:k + ROWS])) for k in range(0, len(texts), ROWS)]
        languages, scores = (np.concatenate(part) for part in zip(*found))
        known = block.column("lettered").to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(np.where(known, languages, UNKNOWN), pa.string()),
             pa.array(np.where(known, scores, 0.0), pa.float64())], names=["doc_id", "lang_pred", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return map_texts(docs.select("doc_id", "text", lettered.alias("lettered")), ["doc_id", "lettered"], each,
                     f"doc_id {kind}, lang_pred string, score double")
