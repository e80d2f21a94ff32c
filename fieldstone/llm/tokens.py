"""Byte-pair token ids of many texts at once, encoding each distinct word once."""

from __future__ import annotations

import base64
import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import tiktoken

from fieldstone.llm import words as W

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 1 << 19
#: Bytes that cannot begin white space: visible ASCII, and the lead byte of U+00C0 to U+00FF.
SURELY_SOLID = np.zeros(256, bool)
SURELY_SOLID[0x21:0x7F] = SURELY_SOLID[0xC3] = True
LETTER = np.zeros(256, bool)
LETTER[[b for b in range(128) if chr(b).isalpha()]] = True
SIGN = SURELY_SOLID & ~LETTER  # visible, neither letter, digit nor apostrophe
SIGN[[0x27, 0xC3, *range(0x30, 0x3A)]] = False


def added_tokens(rank_file: str) -> dict[str, int]:
    """The strings with ids of their own, from the ``.json`` file beside a rank file; none without such a file."""
    described = Path(rank_file).with_suffix(".json")
    return {t["content"]: t["id"] for t in json.loads(described.read_text())["added_tokens"]} if described.exists() else {}


class Tokenizer:
    """Encodes texts with a vocabulary given as the bytes of a ``.tiktoken`` rank file.

    The split pattern never joins a space before a visible character, a sign
    after a letter, or a letter after a single line end with what precedes it.
    Texts are cut there and each distinct piece is encoded once. ``added`` has
    the ids of strings that are one token wherever they occur; what stands
    before and after them is encoded as if it were a text of its own.
    """

    def __init__(self, ranks: bytes, added: dict[str, int] | None = None):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                           mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pairs})
        self._cache: dict[int, list[int]] = {}
        self._added = {string.encode(): [number] for string, number in (added or {}).items()}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._any_added = re.compile(b"|".join(map(re.escape, longest_first))) if self._added else None

    def _encode_piece(self, key: int, piece: bytes) -> list[int]:
        ids = self._cache.get(key)
        if ids is None:
            if len(self._cache) >= CACHED_PIECES:
                self._cache.clear()
            ids = self._cache[key] = self._added.get(piece) or self._encoding.encode_ordinary(piece.decode())
        return ids

    def _find_added(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Where added strings stand; none reaches from one text into the next."""
        found, at = [], 0
        while self._any_added and (match := self._any_added.search(raw, at)):
            a, at = match.span()
            end = int(offsets[np.searchsorted(offsets, a, side="right")])
            if at > end:
                inner = self._any_added.search(raw, a, end)
                if not inner:
                    at = end
                    continue
                a, at = inner.span()
            found.append((a, at))
        return found

    def encode(self, texts: W.Texts, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, each text's followed by ``end``, and the offsets of the texts."""
        data = texts.data
        cut = np.zeros(len(data) + 1, bool)
        cut[:max(0, len(data) - 1)] = (data[:-1] == 0x20) & SURELY_SOLID[data[1:]]
        cut[1:len(data)] |= LETTER[data[:-1]] & SIGN[data[1:]]
        cut[2:len(data)] |= SURELY_SOLID[data[:-2]] & (data[1:-1] == 0x0A) & LETTER[data[2:]]
        raw = data.tobytes()
        whole = self._find_added(raw, texts.offsets)
        for a, b in whole:
            cut[max(0, a - 1):b] = False  # a space before the string ends its piece
        for a, b in whole:
            cut[[a, b]] = True
        cut[texts.offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        hashes, first, which = np.unique(W.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        pieces = [self._encode_piece(h, raw[a:b]) for h, a, b in
                  zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist())]
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter(chain.from_iterable(pieces), np.uint32, int(size.sum()))
        begin = np.cumsum(size) - size
        used = size[which]
        upto = np.concatenate([[0], np.cumsum(used)])
        tokens = flat[np.repeat(begin[which] - upto[:-1], used) + np.arange(upto[-1])]
        text_ends = upto[np.searchsorted(starts, texts.offsets[1:])]
        return np.insert(tokens, text_ends, end), np.concatenate([[0], text_ends + np.arange(1, len(texts) + 1)])
