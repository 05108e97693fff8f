"""Runs of repeated words against a search that tries every period at every place, on made-up words."""

import hashlib
import random

from labcat.llm.periodic_runs import periodic_runs, run_summaries, runs_by_text


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - at >= max(6, 4 * period):
                found.setdefault((at, stop + period), period)
            at = stop + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def text_with_runs(chance):
    letters, words = chance.choice([1, 2, 3, 1000]), []
    for _ in range(chance.randint(0, 4)):
        period = chance.choice([1, 2, 3, 7, 8, 9, 12, 16, 17, 31, 32, 33, 64, 65])
        turn = [str(chance.randrange(letters)) for _ in range(period)]
        start = chance.randrange(period)
        words += (turn * 7)[start:start + chance.randint(3 * period, 6 * period)]
        words += [str(chance.randrange(letters)) for _ in range(chance.randint(0, 9))]
    return words


def test_runs_equal_a_search_of_every_period():
    chance = random.Random(3)
    for _ in range(300):
        texts = [text_with_runs(chance) for _ in range(chance.randint(1, 4))]
        _, runs = runs_by_text([" ".join(words).encode() for words in texts])
        assert runs == [every_run(words) for words in texts]


def test_rows_of_all_kinds(spark):
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "x " + "b c " * 4 + "d", "é é " * 7, "q w e r " * 5000,
             "a a a a a a b b b b b b"]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)] + [(4, texts[4], "y", 2)],
                                 "doc_id long, text string, runs string, start int")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    runs = {k: [tuple(run) for run in r.runs] for k, r in rows.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(0, 6, 1)], 5: [(1, 8, 2)], 6: [(0, 7, 1)], 7: [(0, 20000, 4)],
                    8: [(0, 6, 1), (6, 6, 1)]}
    assert {k: bytes(r.collapsed).decode() for k, r in rows.items()} == {
        0: "", 1: "", 2: "", 3: "a a a a a", 4: "a", 5: "x b c d", 6: "é é", 7: "q w e r", 8: "a b"}
    found = {r.doc_id: r for r in run_summaries(periodic_runs(docs)).collect()}
    assert tuple(found[8])[1:6] == (2, 0, 6, 1, 6000) and tuple(found[3])[1:6] == (0, None, None, None, None)
    assert found[8].runs_sha256 == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert found[0].runs_sha256 == found[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_documents(spark):
    assert run_summaries(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
