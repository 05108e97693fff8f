"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character of a word. A dynamic programme keeps, for each character, the best
score and the number of pieces on the way there. Among equal scores the
longest last piece wins, as in the tokenizers library, whose unigram model
these counts equal. Words begin with a space mark and are independent, so a
word's count is kept and used again.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from labcat.llm.blocks import map_texts

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0  # below the least score of the vocabulary


class UnigramCounter:
    """Counts pieces; characters outside the vocabulary count their UTF-8 bytes, or once for a run of them."""

    def __init__(self, pieces: dict[str, float], byte_fallback: bool = True, most_words: int = 1_000_000):
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._single = {piece for piece in pieces if len(piece) == 1}
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._counts: dict[str, int] = {}
        self._most = most_words

    def count_word(self, word: str) -> int:
        """Pieces of the best path through one word, with its space mark."""
        n = len(word)
        ends: list[list] = [[] for _ in range(n + 1)]
        for last, match in self._automaton.iter(word):  # at each end, the longest piece first
            ends[last + 1].append(match)
        score, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            best = -math.inf
            for length, value in ends[end]:
                if (total := value + score[end - length]) > best:
                    best, count[end] = total, count[end - length] + 1
            char = word[end - 1]
            if char not in self._single and (total := self._unknown + score[end - 1]) > best:
                best, unknown[end] = total, True
                count[end] = count[end - 1] + (len(char.encode()) if self._byte_fallback else not unknown[end - 1])
            score[end] = best
        return count[n]

    def count(self, texts: list[str]) -> list[int]:
        words = [text.split(" ")[text.startswith(" "):] if text else [] for text in texts]
        new = set().union(*words)
        if len(self._counts) + len(new) > self._most:
            self._counts.clear()
        for word in new.difference(self._counts):
            self._counts[word] = self.count_word(SPACE_MARK + word)
        known = self._counts.__getitem__
        return [sum(map(known, w)) for w in words]


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model file, without control, unknown and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


@lru_cache(maxsize=1)
def shared_counter(model_file: str) -> UnigramCounter:
    """One counter for each Python worker, so that tasks share the words it knows."""
    return UnigramCounter(read_pieces(model_file))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokens of every document's whole text: doc_id, n_tokens. Null and empty texts have none."""
    def each(block: pa.RecordBatch) -> pa.RecordBatch:
        counts = shared_counter(model_file).count(block.column("text").to_pylist())
        return pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(counts, pa.int64())],
                                          names=["doc_id", "n_tokens"])

    return map_texts(docs, ["doc_id"], each, "doc_id bigint, n_tokens bigint")


def default_model_file() -> str:
    """The piece vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
