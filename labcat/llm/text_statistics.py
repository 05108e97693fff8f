"""Statistics of whole document texts, taken in one pass.

Words are runs of bytes other than ASCII white space, so letters of any
language count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labcat.llm.blocks import map_texts

WINDOW = 8  # words of a window whose repeats are counted
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes", "n_distinct_words",
          "n_capitals", "n_exclaims", "n_digits", "n_stops", "n_lines"]
_CAPITALS, _DIGITS, _STOPS = bytes(range(65, 91)), b"0123456789", b".,;:?"
# Fixed random odd factors: a window's hash is the sum of its words' hashes by these.
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, WINDOW, np.uint64) * 2 + 1


def _repeats(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each document, words inside a window that it holds twice or more, and its distinct words.

    ``ids`` are the word ids of all documents in a row, ``sizes`` the words of each.
    """
    doc = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
    distinct = np.bincount(np.unique(doc * (int(ids.max(initial=0)) + 1) + ids) // (int(ids.max(initial=0)) + 1),
                           minlength=len(sizes))
    repeated = np.zeros(len(sizes), np.int64)
    if len(ids) < WINDOW:
        return repeated, distinct
    mixed = np.random.default_rng(11).integers(0, 1 << 63, int(ids.max()) + 1, np.uint64)[ids]
    n = len(ids) - WINDOW + 1
    keys = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        keys += mixed[k:n + k] * _FACTORS[k]
    keys ^= keys >> np.uint64(32)
    keys += doc[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    inside = np.flatnonzero(doc[:n] == doc[WINDOW - 1:])  # windows within one document
    order = inside[np.argsort(keys[inside], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, order[twice], 1)
    np.add.at(change, order[twice] + WINDOW, -1)
    return np.bincount(doc, np.cumsum(change[:-1]) > 0, len(sizes)).astype(np.int64), distinct


def count_block(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for each of some UTF-8 texts."""
    vocabulary: dict[bytes, int] = {}
    rows, ids = [], []
    without = lambda text, chars: len(text) - len(text.translate(None, chars))
    for text in texts:
        words = text.split()
        ids.append(np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in words), np.int64, len(words)))
        word_bytes = b"".join(words)
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        rows.append((len(words), len(word_bytes.decode("utf-8", "replace")), without(word_bytes, SYMBOLS),
                     len(lines) - len(set(lines)), len(text), without(word_bytes, _CAPITALS), word_bytes.count(b"!"),
                     without(word_bytes, _DIGITS), without(word_bytes, _STOPS), len(lines)))
    n_words, chars, symbols, dup, size, capitals, exclaims, digits, stops, lines = np.array(rows, np.int64).T
    repeated, distinct = _repeats(np.concatenate(ids), n_words)
    return dict(zip(COUNTS, (n_words, chars, symbols, dup, repeated, size, distinct, capitals, exclaims, digits,
                             stops, lines)))


def document_statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The COUNTS of every document's whole text beside doc_id and the ``keep`` columns; null texts count nothing."""
    keep = ["doc_id", *(keep or [])]
    kinds = dict(docs.dtypes)

    def each(block: pa.RecordBatch) -> pa.RecordBatch:
        counts = count_block(block.column("text").cast(pa.binary()).to_pylist())
        return pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), *(pa.array(counts[c]) for c in COUNTS)],
                                          names=[*keep, *COUNTS])

    return map_texts(docs, keep, each, ", ".join([f"`{c}` {kinds[c]}" for c in keep] + [f"{c} bigint" for c in COUNTS]))
