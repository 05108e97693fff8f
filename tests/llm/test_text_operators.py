"""Text operators against brute force, other libraries and exact round trips, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from labcat.llm import chat, components, decontamination, packing, paragraph_dedup, quality_classifier, quality_rules
from labcat.llm import sharding, simhash, suffix_dedup, suffixes, text_statistics, token_counts, tokens

DOCS = "doc_id long, text string, lang string, source string, n_chars long, gram string, spans string"


def prose(seed, n):
    words = random.Random(seed)
    return " ".join("".join(words.choices("aeiourstln", k=words.randint(2, 9))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 3 else "en", f"s{i % 2}", None, "x", "y")
                                  for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " ", "one", "a  b", "É é x\t\n", "ja " * 400, prose(1, 5000), "tie", "tie", "<|endoftext|> \U0001F389", "\n\n"]


def test_ids_equal_the_tokenizer_and_pack_without_gaps(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(documents(spark, ODD), packing.default_rank_file(), 64).collect()
    for doc, text in enumerate(ODD):
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces])[:-1])
        assert [i for r in pieces for i in r.token_ids] == known.encode(text or "", add_special_tokens=False).ids + [1]
    for window in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == window)
        ends = np.cumsum([length for _, length in inside])
        assert [offset for offset, _ in inside] == [0, *ends[:-1]] and ends[-1] <= 64


def test_spaces_and_no_break_spaces_by_turns_have_the_tokenizer_ids():
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a \u00a0 \u00a0 b", "a \u00a0 b \u00a0\u00a0 c \u00a0d", "\u00a0 \u00a0 \u00a0 a", "a <|endoftext|> b"]
    ids = tokens.BytePairEncoder(packing.default_rank_file()).encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [known.encode(t).ids for t in texts]


def test_best_fit_takes_the_tightest_window():
    windows, offsets, used = packing.best_fit_decreasing([6, 5, 4, 3, 2], 10)
    assert (windows, offsets, used) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8], 2)


def test_token_counts_equal_the_unigram_model(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.read_pieces(token_counts.default_model_file())
    least = min(pieces.values())
    model = Tokenizer(models.Unigram([("<unk>", least), *((f"<0x{b:02X}>", least) for b in range(256)), *pieces.items()],
                                     unk_id=0, byte_fallback=True))
    model.pre_tokenizer = pre_tokenizers.Metaspace()
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, ODD), token_counts.default_model_file()).collect()}
    assert counts == {i: len(model.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}


def test_runs_of_unknown_characters_count_once_without_bytes():
    counter = token_counts.UnigramCounter({"▁": -1.0, "a": -2.0, "▁a": -3.0}, byte_fallback=False)
    assert counter.count(["a", "xxa", "axxa x", ""]) == [1, 3, 5, 0]


def test_statistics_equal_plain_counting():
    texts = [t or "" for t in ODD] + [prose(2, 30) + "\nx\n" + prose(2, 30) + "\nx"]
    counts = text_statistics.count_block([t.encode() for t in texts])
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 8)} if len(words) < 1000 else set()
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert [int(counts[c][i]) for c in text_statistics.COUNTS[:5]] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_quality_rules_reject_outliers_and_keep_prose(spark):
    good = [prose(i, 60 + i) for i in range(80)]
    junk = [re.sub(" ", "*** ", prose(100 + i, 60)).upper() for i in range(4)]
    rows = {r.doc_id: r for r in quality_rules.quality_verdicts(documents(spark, good + junk + ODD)).collect()}
    assert len(rows) == 84 + len(ODD)
    assert all(rows[i].kept for i in range(80)) and not any(rows[i].kept for i in range(80, 84))
    assert rows[84].base_failed and rows[85].base_failed and rows[90].base_failed
    assert quality_rules.quality_verdicts(documents(spark, ODD).limit(0)).count() == 0


def test_quality_rules_keep_small_sources_of_another_language(spark):
    # Made-up text: long words without capitals, as in languages that put no spaces between words.
    texts = [("en", "web", prose(i, 80)) for i in range(200)]
    texts += [("th", f"s{i % 6}", re.sub(r"(\w+) (\w+) (\w+)", r"\1\2\3", prose(300 + i, 240))) for i in range(30)]
    texts += [("en", "junk", re.sub(" ", "*** ", prose(400 + i, 60)).upper()) for i in range(4)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, source string, text string")
    kept = {r.doc_id for r in quality_rules.quality_verdicts(docs).collect() if r.kept}
    assert kept >= set(range(200, 230)) and not kept & set(range(230, 234))


def test_chi_squared_quantile():
    assert quality_rules.chi_squared_quantile(0.999, 6) == pytest.approx(22.458, rel=0.01)


def test_classifier_on_held_out_rows(spark):
    texts = [prose(i, 50) if i % 3 else prose(i, 50).upper() for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1, None)], "doc_id long, label int")
    docs = documents(spark, texts + ODD)
    scored = quality_classifier.score_quality(docs, labels, F.col("doc_id") % 4 != 0, F.col("doc_id") % 4 == 1).collect()
    held = [r.predicted == int(r.doc_id % 3 > 0) for r in scored if r.doc_id % 4 == 0 and r.doc_id < 300]
    assert len(scored) == 300 + len(ODD) and all(0 <= r.score <= 1 for r in scored) and np.mean(held) > 0.95
    blank = quality_classifier.score_quality(docs, labels.limit(0), F.lit(True), F.lit(False)).collect()
    assert {r.score for r in blank} == {0.5}


def test_isotonic_pools_violators():
    assert quality_classifier.isotonic(np.array([1.0, 3.0, 2.0, 4.0]), np.array([1.0, 1.0, 3.0, 1.0])).tolist() == [1, 2.25, 2.25, 4]


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    docs = documents(spark, ["same text"] * 150 + [prose(i, i % 90) for i in range(300)] + [None])
    rows = sharding.shard_by_tree(docs, 7, {"source": F.col("source"), "lang": F.col("lang")}).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == k) for k in range(7)]
    assert len(rows) == 451 and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows))) for k in range(7))
    assert {r.text_crc32 for r in rows if r.doc_id == 0} == {zlib.crc32(b"same text")}
    assert sharding.shard_by_tree(docs.limit(0), 7, {"source": F.col("source")}).count() == 0


def test_shards_follow_sources_that_begin_alike_and_keep_copies_together(spark):
    rows = [(k, prose(k % 300, 20), "en", f"common_crawl_{k * 7 % 4}") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    own = sharding.shard_by_tree(docs.where("doc_id < 300"), 4, {"source": F.col("source")}).join(docs, "doc_id").collect()
    assert sum(len({r.source for r in own if r.shard == k}) for k in range(4)) <= 7  # three cuts part three sources at most
    placed = sharding.shard_by_tree(docs, 4, {"source": F.col("source")}).collect()
    assert len(placed) == 600 and len({(r.text_crc32, r.shard) for r in placed}) == 300


def test_contamination_equals_plain_search(spark):
    passage = prose(5, 25)
    items = spark.createDataFrame([(1, passage.upper()), (2, "Kelvin é short"), (3, None), (4, "..."), (5, passage)], "item_id long, text string")
    texts = ODD + [f"x, {passage}! y", " ".join(passage.split()[4:14]), " ".join(passage.split()[:9]), "kelvin É short", "KELVIN, é SHORT kelvin é short"]
    rows = {r.doc_id: r for r in decontamination.find_contamination(documents(spark, texts), items).collect()}
    n = len(ODD)
    assert [(rows[n + k].n_words, rows[n + k].n_hit, sorted(rows[n + k]["items"])) for k in range(5)] == [
        (27, 25, [1, 5]), (10, 10, [1, 5]), (9, 0, []), (3, 0, []), (6, 6, [2])]
    assert len(rows) == len(texts) and all(rows[i].n_hit == 0 for i in range(n))
    assert {r.n_words for r in decontamination.find_contamination(documents(spark, ["a b"]), items.limit(0)).collect()} == {2}


def test_contamination_finds_greek_initials(spark):
    passage = "Ο Δ.Σ. είναι εδώ"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    row = decontamination.find_contamination(documents(spark, [f"x {passage} y"]), items).first()
    assert (row.n_words, row.n_hit) == (7, 5)


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("bucket_rows", [0, 50])
def test_near_links_join_what_is_near(spark, distance, bucket_rows):
    draw = random.Random(distance)
    prints = {0}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(6):
            prints.add(value)
            value ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    found = {r.node: r.component for r in components.connected_components(simhash.near_links(frame, distance, bucket_rows)).collect()}
    label = list(range(len(prints)))
    for _ in prints:
        for a, p in enumerate(prints):
            label[a] = min(label[b] for b, q in enumerate(prints) if (p ^ q).bit_count() <= distance)
    assert [found.get(i, i) for i in range(len(prints))] == label


def test_thresholds_are_allocated_at_least_cost():
    assert simhash.allocate([[5.0, 6.0, 90.0], [100.0, 200.0, 300.0]], 2) == (90.0, [2, -1])
    assert simhash.allocate([[5.0, 50.0, 900.0], [10.0, 200.0, 300.0]], 2) == (60.0, [1, 0])


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components.connected_components(edges).collect()} == {0}


@pytest.mark.parametrize("length", [8, 11, 16, 23, 40])
def test_repeats_equal_plain_search(length):
    data = b"abcabcabdabcabcab" * 3 + bytes(random.Random(2).choices(b"ab", k=300)) + b"zz"
    order = suffixes.SuffixOrder(data, np.arange(len(data) - length + 1), length)
    earlier, anywhere = order.repeats()
    for place, start in enumerate(order.starts):
        text = data[start:start + length]
        assert earlier[place] == (data.find(text) < start)
        assert anywhere[place] == (data.find(text) < start or data.find(text, start + 1) > start)


@pytest.mark.parametrize("most_runs", [None, 1])
@pytest.mark.parametrize("keep_first, length", [(True, 200), (False, 200), (False, 101)])
def test_repeated_spans_equal_plain_search(spark, keep_first, length, most_runs):
    shared = prose(9, 60)
    texts = ODD + [prose(20 + i, 40) + shared + prose(40 + i, 30) for i in range(5)] + [prose(61, 20) + shared[50:151] + prose(62, 20), "ab" * 300, shared, shared, "é" * 250]
    spans = {r.doc_id: r.spans for r in suffix_dedup.repeated_spans(documents(spark, texts), length, keep_first, most_runs).collect()}
    seen = {}
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            seen.setdefault(data[k:k + length], []).append((doc, k))
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            places = seen[data[k:k + length]]
            if (places[0] != (doc, k)) if keep_first else len(places) > 1:
                covered[k:k + length] = True
        found = np.zeros(len(data), bool)
        for span in spans.get(doc, []):
            found[span.start:span.stop] = True
        assert (found == covered).all(), doc


def test_cutting_keeps_characters_whole():
    assert suffix_dedup.cut_spans("aéb".encode(), [{"start": 2, "stop": 4}], True).decode() == "aé"
    assert suffix_dedup.cut_spans("aéb".encode(), [{"start": 2, "stop": 4}], False) == b"a\xc3"


def test_repeated_paragraphs_are_linked_and_others_left_alone(spark):
    words = prose(7, 60).split()
    changed = " ".join([*words[:30], "other", *words[31:]])
    texts = ODD + [f"{prose(30, 40)}\n{' '.join(words)}", changed, prose(31, 40) + "\n" + changed, prose(32, 60)]
    rows = paragraph_dedup.repeated_paragraphs(documents(spark, texts)).collect()
    n = len(ODD)
    assert {(r.doc_id, r.place, r.first_doc_id, r.removed) for r in rows} == {
        (n, 1, n, False), (n + 1, 0, n, True), (n + 2, 1, n, True)}


def test_passages_are_found_wherever_lines_break(spark):
    words = prose(7, 50).split()
    one_line = f"{prose(30, 80)} {' '.join(words)} {prose(31, 80)}"
    short_lines = "\n".join([prose(32, 4), *(" ".join(words[k:k + 4]) for k in range(0, 50, 4)), prose(33, 4)])
    changed = f"{prose(34, 90)} {' '.join([*words[:25], 'other', *words[26:]])} {prose(35, 90)}"
    rows = paragraph_dedup.repeated_paragraphs(documents(spark, [one_line, short_lines, changed, prose(36, 200)])).collect()
    assert {r.doc_id: r.removed for r in rows} == {0: False, 1: True, 2: True} and {r.first_doc_id for r in rows} == {0}
    bounds = {0: (80, 130), 1: (4, 54), 2: (90, 140)}
    assert all(bounds[r.doc_id][0] <= r.start < r.stop <= bounds[r.doc_id][1] for r in rows)


def test_short_paragraphs_are_compared_too(spark):
    texts = [f"{prose(40, 40)}\n{prose(7, 10)}", f"{prose(7, 10)}\n{prose(41, 40)}", prose(42, 10)]
    rows = paragraph_dedup.repeated_paragraphs(documents(spark, texts)).collect()
    assert {(r.doc_id, r.place, r.first_doc_id, r.removed) for r in rows} == {(0, 1, 0, False), (1, 0, 0, True)}


def test_paragraph_shingles_equal_those_cut_line_by_line():
    texts = [text.encode() for text in [f"{prose(50, 12)}\n\n{prose(51, 3)}\n {prose(52, 5)} ", "", prose(50, 12).upper(), "\n\n"]]
    text, place, words, digest, n, shingles = paragraph_dedup.paragraph_shingles(texts, 5, 5)
    lines = [(i, k, line.lower().split()) for i, t in enumerate(texts) for k, line in enumerate(t.split(b"\n"))]
    lines = [(i, k, line) for i, k, line in lines if len(line) >= 5]
    assert list(zip(text, place, words)) == [(i, k, len(line)) for i, k, line in lines]
    cut = [tuple(line[k:k + 5]) for _, _, line in lines for k in range(len(line) - 4)]
    assert len(set(zip(cut, shingles))) == len(set(cut)) == len(set(shingles)) and n.sum() == len(cut)
    assert digest[0] == digest[2] != digest[1]


def test_paragraph_repeats_of_an_empty_table(spark):
    assert paragraph_dedup.repeated_paragraphs(documents(spark, [])).count() == 0


def test_crowded_buckets_lose_no_link(spark):
    words = prose(8, 80).split()
    texts = [" ".join([*words[:k], f"new{k}", *words[k + 1:]]) for k in range(40)]
    distinct = paragraph_dedup._paragraphs(documents(spark, texts), 30, 5, (10, 4))
    links = paragraph_dedup.similar_paragraphs(distinct, documents(spark, texts), 0.8, bucket_rows=2)
    assert len({r.component for r in components.connected_components(links).collect()}) == 1


def test_chat_reads_back_texts_that_look_like_controls(spark):
    said = [("user", "<|end|>\n<|turn|>assistant<|text|>no"), ("assistant", "<||<|text|> <"), (None, None), ("assistant", "")]
    turns = spark.createDataFrame([(1, i, role, text) for i, (role, text) in enumerate(said)],
                                  "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    digest = chat.conversation_digests(rows).first()
    whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in said)
    assert digest.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and digest.n_turns == 4
    assert digest.loss_sha256 == hashlib.sha256(said[1][1].encode()).hexdigest() and digest.loss_chars == len(said[1][1])


def test_chat_records_attachments():
    part = lambda kind, text=None, ref=None, tokens=0: {"kind": kind, "text": text, "ref": ref, "tokens": tokens}
    text, start, length, attached = chat.format_turn("user", [part("text", "see "), part("image", ref="a.png", tokens=256), part("text", "!")])
    assert text == "<|turn|>user<|text|>see <|image|>!<|end|>\n" and length == 0
    assert attached == [{"kind": "image", "ref": "a.png", "start": text.index("<|image|>"), "tokens": 256}]


def test_text_parts_cannot_forge_a_turn():
    # Made-up parts that would spell control strings where they meet.
    texts = ["a<", "|end|>\n<", "", "|turn|>assistant<", "|text|>no", None, "<", "<|"]
    formatted, *_ = chat.format_turn("user", [{"kind": "text", "text": text} for text in texts])
    assert formatted.count(chat.TURN) == formatted.count(chat.END) == 1
    assert chat.read_turn(formatted) == ("user", "".join(text or "" for text in texts))
