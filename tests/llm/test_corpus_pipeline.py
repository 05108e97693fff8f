"""The whole chain of stages on a few made-up documents, good ones and one for each reason to go."""

import random

import pytest

import corpus_pipeline

VOCABULARY = ["".join(random.Random(k).choices("aeiourstln", k=3 + k % 6)) for k in range(3000)]


def prose(seed, n=150):
    words = random.Random(seed).choices(VOCABULARY, k=n)
    return "\n".join(" ".join(words[k:k + 12]) + "." for k in range(0, n, 12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    shared = prose(900, 60)
    texts = [prose(k) for k in range(40)]
    texts += [prose(3), prose(4) + " ", None, "", "too short", "again and again " * 60]  # 40 to 45
    texts += [prose(50) + shared, shared + prose(51), prose(52) + " " + prose(800, 25) + " " + prose(53)]  # 46 to 48
    rows = [(k, text, None if k == 5 else "en", "s", len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", prose(800, 25)), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_and_read(stage(spark, docs, folder), name)
        assert docs.columns == corpus_pipeline.COLUMNS
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    good = set(range(40)) | {46, 47, 48}
    assert set(kept["quality_rules"]) == good | {40, 41}
    assert set(kept["near_duplicates"]) == good
    assert {k for k, text in kept["repeated_text"].items() if text != kept["near_duplicates"][k]} == {47}
    assert set(kept["repeated_text"]) == good and set(kept["decontamination"]) == good - {48}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in packed} == good - {48}


def test_stages_accept_no_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, none, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
