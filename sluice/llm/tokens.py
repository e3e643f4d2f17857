"""Exact token ids of whole texts at the speed of a dictionary look-up per word.

Texts repeat their words, and a tokenizer that drops white space encodes each word by itself. So
words are encoded once and their ids kept; a text is the joined ids of its words. The tokenizer is
read on Spark's driver and sent to the tasks, which need no file of their own.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_KEPT_WORDS = 600_000
_PLAIN = re.compile(r"[!-~\u00df-\u00f6\u00f8-\u00ff]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte: visible Latin-1
    characters stand for themselves, the others take the code points from 256 on in order."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Maps a lower-case UTF-8 word to its ids, as the bytes of unsigned 32-bit little-endian numbers.

    ``tokenizer`` is the JSON of a lower-casing byte-level BPE tokenizer that drops white space.
    Words of ASCII and lower-case Latin-1 letters go straight to its merges; all others take its
    full pipeline.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.letters = _byte_letters()
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN.fullmatch(text):
            ids = b"".join(map(self._piece, _PIECES.findall(text)))
        else:
            ids = self.encode_fully(text)
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            found = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()
            if len(self.pieces) >= _KEPT_WORDS // 2:
                self.pieces.clear()
            self.pieces[piece] = found
        return found

    def encode_fully(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text. Texts that may spell out a special token take the full pipeline."""
        if b"<|" in text:
            return self.encode_fully(text.decode())
        return b"".join([self[word] for word in text.lower().split()])


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this worker process, kept between tasks."""
    return WordEncoder(tokenizer)
