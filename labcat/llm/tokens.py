"""Token ids of whole texts by a byte-level BPE vocabulary.

The split pattern of this vocabulary never joins a word with the space that
follows it, so a text's ids are the ids of its space-separated units in a
row. Units repeat, so their ids are kept in a dictionary of bounded size and
only new units are encoded. Texts in which a run of spaces can be one token
are encoded whole: those with two spaces in a row, or with single and no-break
spaces by turns, as text taken from HTML has. So are those with a special token.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np

# The published split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_BREAK = "\u00a0"
SPECIAL = {"<|endoftext|>": 50256}  # special tokens of the vocabulary; the end of a document

_WHOLE = ["  ", f" {NO_BREAK} {NO_BREAK}", *SPECIAL]  # texts with one of these are encoded whole


class BytePairEncoder:
    """Encodes texts to little-endian 32-bit ids; a special token's string in a text is that token."""

    def __init__(self, rank_file: str, most_units: int = 500_000):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._whole = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self._opens = np.zeros(max(ranks.values()) + 1, bool)  # ids of tokens that begin with a space
        self._opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self._units: dict[str, bytes] = {}
        self._most = most_units

    def encode(self, texts: list[str]) -> list[bytes]:
        # A text's first unit has no space before it; a text whose spaces can be joined is one unit.
        firsts, units = zip(*((text, []) if any(whole in text for whole in _WHOLE) else (parts[0], parts[1:])
                              for text in texts for parts in [text.split(" ")])) if texts else ((), ())
        new = set().union(*units)
        if len(self._units) + len(new) > self._most:
            self._units.clear()
        if new := new.difference(self._units):
            self._learn(sorted(new, key=NO_BREAK.__eq__))  # last, where no other unit can join it
        known = self._units.__getitem__
        return [self._ids(first) + b"".join(map(known, u)) for first, u in zip(firsts, units)]

    def _ids(self, text: str) -> bytes:
        return np.asarray(self._whole.encode(text, allowed_special="all"), "<u4").tobytes()

    def forget(self) -> None:
        """Frees the units learned so far."""
        self._units.clear()

    def _learn(self, words: list[str]) -> None:
        """Encodes many units at once and cuts the ids where a token begins with a space."""
        ids = np.asarray(self._whole.encode_ordinary(" " + " ".join(words)), "<u4")
        cuts = (np.flatnonzero(self._opens[ids]) * 4).tolist()
        data = ids.tobytes()
        self._units.update(zip(words, map(data.__getitem__, map(slice, cuts, [*cuts[1:], len(data)]))))


@lru_cache(maxsize=1)
def shared_encoder(rank_file: str) -> BytePairEncoder:
    """One encoder for each Python worker, so that tasks share its vocabulary."""
    return BytePairEncoder(rank_file)
