"""Phrase counts and scores against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from labcat.llm.phrases import collocations, gather, pack_filter, scatter, unpack_filter


def plain_collocations(rows, least, best, absorbed):
    counts, totals, answer = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            inside = lambda longer: any(longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(p) > len(phrase) and 100 * b >= absorbed * a and inside(p) for p, b in frequent.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        answer += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(answer)


def made_up_rows(seed, texts=150):
    chance = random.Random(seed)
    words = ["a", "B", "c", "Éa", "é", "de", "x-y", "#", "\x00q", "zz"]
    fixed = [chance.choices(words, k=chance.randint(2, 7)) for _ in range(5)]
    for k in range(texts):
        parts = [chance.choice(fixed) if chance.random() < 0.5 else chance.choices(words, k=3) for _ in range(chance.randint(0, 30))]
        yield "".join(" ".join(part) + chance.choice([" ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?"]) for part in parts), chance.choice(["en", "old fr", None])


def test_collocations_equal_plain_counting(spark):
    rows = [*made_up_rows(1), (None, "en"), ("", None), ("a b", "es"), ("A a a a a a a a a a a", "old fr")]
    docs = spark.createDataFrame([(k, *row, "n", 1) for k, row in enumerate(rows)], "doc_id long, text string, lang string, words string, n int")
    for best, absorbed in ((2000, 100), (7, 60)):
        found = collocations(docs, least=12, best=best, absorbed=absorbed).collect()
        assert sorted(map(tuple, found)) == plain_collocations(rows, 12, best, absorbed)


def test_scores_stay_exact_beyond_64_bits(spark):
    assert spark.sql("select (1000 * cast(4000000000000000 as decimal(19,0)) * cast(9000000000000001 as decimal(16,0))) div "
                     "(cast(4000000000000000 as decimal(19,0)) * cast(4000000000000007 as decimal(19,0)))"
                     ).first()[0] == 1000 * 9000000000000001 // 4000000000000007


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("a b c", "en")], "text string, lang string")
    assert collocations(docs).count() == 0 and collocations(docs.limit(0)).count() == 0


def test_filters_lose_nothing():
    chance = np.random.default_rng(4)
    keys = chance.integers(0, 1 << 63, 5000, np.uint64) * 2 + 1
    assert (gather(scatter(keys)) == keys).all() and (scatter(gather(keys)) == keys).all()
    for shared in (0, 3, 11):
        for size in (1, 2, 100, 5000):
            some = np.unique(keys[:size] >> np.uint64(shared) | np.uint64(5 << 64 - shared if shared else 0))
            counts = chance.choice([1, 2, 254, 255, 1 << 40], len(some))
            back = unpack_filter(pack_filter(some, counts, shared), shared, 5 if shared else 0)
            assert (back[0] == some).all() and (back[1] == counts).all()
