"""Language models on made-up words built from each language's own syllables."""

import random

import numpy as np
from pyspark.sql import functions as F

from labcat.llm.language_id import UNKNOWN, family_of, identify_languages, separating_weights, trigram_weights

SYLLABLES = {"en": "the ing tion wh ou ea", "de": "sch ung ei ß ch pf", "fr": "eau oi que ai é è", "es": "ción ll rr ñ os ez",
             "xx": "kra zul vib oq yim"}


def text_of(language, seed, words=60):
    chance = random.Random(f"{language}{seed}")
    return " ".join("".join(chance.choices(SYLLABLES[language].split(), k=chance.randint(1, 4))) for _ in range(words)).capitalize()


def test_held_out_texts_get_their_language(spark):
    rows = [(k, text_of(language, k), language, "s") for k in range(60) for language in SYLLABLES]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, k long, text string, lang string, score string")
    found = identify_languages(docs, F.col("k") >= 20).join(docs.select("doc_id", "k", "lang"), "doc_id").where("k < 20").collect()
    assert len(found) == 100 and all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in found)


def test_rows_of_all_kinds(spark):
    odd = [None, "", " 12 !?\n", "\U0001F389 7", "Ω", text_of("de", 1, 100_000)]
    rows = [(k, text_of(language, k), language) for k in range(20) for language in ("en", "de")]
    rows += [(100 + k, text, None) for k, text in enumerate(odd)] + [(105, odd[5], "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in identify_languages(docs, F.lit(True)).collect() if row.doc_id >= 100}
    assert [found[100 + k].lang_pred for k in range(4)] == [UNKNOWN] * 4 and found[100].score == 0
    assert found[104].lang_pred in ("en", "de") and found[105].lang_pred == "de"
    assert {row.lang_pred for row in identify_languages(docs, F.lit(False)).collect()} == {UNKNOWN}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_weights_are_the_least_of_the_loss():
    chance = np.random.default_rng(2)
    rows, sides = chance.normal(size=(80, 5)), np.where(np.arange(80) % 2, 1.0, -1.0)
    rows[:, 0] += sides
    loss = lambda w: 0.1 * w @ w + (np.maximum(0, 1 - sides * (rows @ w[:-1] + w[-1])) ** 2).sum()
    best = separating_weights(rows, sides)
    assert all(loss(best) <= loss(best + step) for step in chance.normal(size=(200, 6)) * 1e-3)


def test_trigrams_of_long_texts_are_all_counted_once():
    text = text_of("fr", 3, 300_000).encode()
    assert len(text) > 1 << 20
    whole = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    grams = (whole[:-2] << 16 | whole[1:-1] << 8 | whole[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    counts = np.bincount(grams, minlength=4096)
    assert np.allclose(trigram_weights([text])[0] ** 2 * counts.sum(), counts, atol=1)


def test_families():
    assert (family_of("EN-gb"), family_of("fr"), family_of("tlh")) == ("germanic", "romance", "tlh")
