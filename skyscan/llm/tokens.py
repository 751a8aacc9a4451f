"""Token ids of whole texts by a word-level tokenizer file, with a bounded cache of words."""

from __future__ import annotations

import string

from tokenizers import Tokenizer

# No pre-token of the vocabulary's split pattern crosses a space, and a run of these
# characters after letters is a pre-token of its own.  An apostrophe may start a contraction.
_PUNCTUATION = string.punctuation.replace("'", "")


class WordTokenizer(dict):
    """Maps a space-free piece of text to its ids as little-endian unsigned 32-bit bytes.

    For tokenizers that drop white space, lower-case the text and never merge across
    words: the ids of a text are then those of its pieces, so repeated words are
    looked up instead of merged again.  At most ``max_words`` pieces are remembered.
    """

    def __init__(self, path: str, max_words: int = 250_000):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._max_words = max_words

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha():
            low = piece.lower()
            ids = self[low] if low != piece else self._pack(token.id for token in self._merge(piece))
        else:
            word = piece.rstrip(_PUNCTUATION)
            if word != piece and word.isalpha():
                ids = self[word] + self[piece[len(word):]]
            else:
                ids = self._pack(self._tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) >= self._max_words:
            self.clear()
        self[piece] = ids
        return ids

    @staticmethod
    def _pack(ids) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; none for a null or empty one."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))
