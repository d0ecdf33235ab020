"""Fast, exact tokenization with a public tokenizer file whose words never cross white space.

Such a tokenizer gives a word the same ids wherever it stands, so a task encodes each word
once and looks it up afterwards.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex

#: A text with one of these is read whole: they change what a space, letter or special token is.
_UNUSUAL = ("Σ", "\x00", "\x1c", "\x1d", "\x1e", "\x1f")
#: Pieces of text remembered by one task before it starts anew; bounds its memory.
REMEMBERED = 600_000
_TRAILING = ".,;:!?"


def _visible_bytes() -> dict[int, str]:
    """The visible characters by which byte-level vocabularies spell bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Lookup(dict):
    """A dictionary that computes and keeps the values it lacks."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self._compute(key)
        return value


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned numbers of ``width`` bytes.

    The file must describe a byte-level BPE with marked word ends that lower-cases its input
    and finds words by one pattern.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        steps = described["pre_tokenizer"].get("pretokenizers", [])
        patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        if not described["model"].get("end_of_word_suffix") or len(patterns) != 1:
            raise ValueError(f"{path} doesn't describe a tokenizer of separate words")
        self._find = regex.compile(patterns[0]).findall
        self._whole_only = (*_UNUSUAL, *(t["content"] for t in described["added_tokens"]))
        size = max(self._whole.get_vocab(with_added_tokens=True).values()) + 1
        self.width = 2 if size <= 1 << 16 else 4
        self._spelled = [i.to_bytes(self.width, "little") for i in range(size)]
        self._visible = _visible_bytes()
        self._words = _Lookup(self._word)
        self._pieces = _Lookup(self._piece)

    def _word(self, word: str) -> bytes:
        shown = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self._visible)
        return b"".join([self._spelled[t.id] for t in self._whole.model.tokenize(shown)])

    def _piece(self, piece: str) -> bytes:
        word = piece.rstrip(_TRAILING)
        if word.isalpha():
            rest = piece[len(word) :]
            return self._words[word] + self._words[rest] if rest else self._words[word]
        return b"".join(map(self._words.__getitem__, self._find(piece)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, the same as if the tokenizer had read it whole."""
        if not text:
            return b""
        if any(s in text for s in self._whole_only) or not unicodedata.is_normalized("NFC", text):
            ids = self._whole.encode(text, add_special_tokens=False).ids
            return np.array(ids, f"<u{self.width}").tobytes()
        pieces = text.lower().split()
        if len(self._pieces) > REMEMBERED:
            self._pieces.clear()
            self._words.clear()
        return b"".join(map(self._pieces.__getitem__, pieces))
