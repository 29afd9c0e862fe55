"""Cutting text into the pieces that byte-level BPE encodes on their own."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import cache

import regex
import tiktoken

#: Contractions, words, numbers and other runs with the space before them, then white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SPACE_AFTER_SPACE = re.compile(r"^ |\s ")
_CUT = re.compile(r"(?<=\S)(?= )")

#: Longer pieces are rare and would fill the cache.
_CACHED_CHARS = 40


@cache
def exact_pattern() -> str:
    """``SPLIT_PATTERN`` for the regex module, with the letters and numbers that tiktoken knows.

    The two libraries follow different versions of Unicode. Among characters that are new in
    either, tiktoken shows what it takes for a letter: its only merges here join a letter or
    digit with a first byte, and they happen within one piece of text only.
    """
    merges = {bytes([b]): b for b in range(256)}
    merges |= {bytes([first, b]): 256 + i for i, (first, b) in enumerate((f, b) for f in b"a1" for b in range(128, 256))}
    probe = tiktoken.Encoding("probe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    pattern = SPLIT_PATTERN
    for name, before in (("L", "a"), ("N", "1")):
        known = regex.compile(rf"\p{{{name}}}")
        new = [c for c in map(chr, range(128, 0x110000)) if unicodedata.category(c) == "Cn" and known.match(c)]
        others = [c for c in new if len(probe.encode_ordinary(before + c)) > len(c.encode())]
        if others:
            pattern = pattern.replace(rf"\p{{{name}}}", rf"[\p{{{name}}}--[{_ranges(others)}]]")
    return "(?V1)" + pattern


def _ranges(characters: list[str]) -> str:
    """Ascending characters as the inside of a character class."""
    runs: list[list[str]] = []
    for c in characters:
        if runs and ord(runs[-1][1]) == ord(c) - 1:
            runs[-1][1] = c
        else:
            runs.append([c, c])
    return "".join(f"{first}-{last}" for first, last in runs)


class PieceCache(dict):
    """Encoded pieces by their text, up to ``size`` of them: the first ones, so mostly frequent ones."""

    def __init__(self, encode: Callable[[str], bytes], split: Callable[[str], list[str]], prefix: str, size: int):
        super().__init__()
        self._encode, self._split, self._prefix, self._size = encode, split, prefix, size

    def __missing__(self, piece: str) -> bytes:
        whole = self._prefix + piece
        # Letters alone are one piece in any case.
        first, *others = [whole] if piece.isalpha() else self._split(whole) or [whole]
        out = self[first[len(self._prefix) :]] if others else self._encode(first)
        out += b"".join(map(self._encode, others))
        if len(piece) <= _CACHED_CHARS and len(self) < self._size:
            self[piece] = out
        return out


class CachedEncoder:
    """Encodes whole texts piece by piece.

    The split patterns of byte-level BPE let a space only begin a token or belong to a run
    of white space, so a text may be cut before every space that follows a non-space: the
    ids of the pieces, joined, are the ids of the text. ``encode`` turns what ``split`` finds
    in a piece into ids as packed bytes.
    """

    def __init__(self, encode: Callable[[str], bytes], split: Callable[[str], list[str]], cached: int):
        self._plain = PieceCache(encode, split, "", cached // 8)
        self._spaced = PieceCache(encode, split, " ", cached)

    def __call__(self, text: str) -> bytes:
        if _SPACE_AFTER_SPACE.search(text):
            return b"".join(map(self._plain.__getitem__, _CUT.split(text)))
        first, *rest = text.split(" ")
        return self._plain[first] + b"".join(map(self._spaced.__getitem__, rest))
