"""Token ids of whole texts from the merge ranks of a byte-level vocabulary, with a word cache."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable

import tiktoken

#: The vocabulary's split pattern: contractions, letters, numbers, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordCache:
    """Ids of a text as little-endian 32-bit numbers, word by word.

    A space starts a new token unless more white space follows, so texts are cut
    at spaces and the ids of the first ``limit`` short words are kept for later
    texts. Texts with white space after a space are encoded whole; the ids are
    the same either way. ``encode_all`` gives the ids of each of several strings.
    """

    def __init__(self, encode_all: Callable[[list[str]], Iterable[list[int]]], limit: int = 150_000):
        self.encode_all, self.limit, self.known = encode_all, limit, {}

    def of_text(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        new = set(rest).difference(self.known)
        if any(not word or word[0].isspace() for word in new):
            return self._packed([text])[0]
        full = len(self.known) >= self.limit
        words = list(new)
        self.known.update(zip(words, self._packed([" " + word for word in words])))
        ids = b"".join([*self._packed([first]), *map(self.known.__getitem__, rest)])
        for word in words:
            if full or len(word) > 64:
                del self.known[word]
        return ids

    def _packed(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.encode_all(texts)]


def fast_encoder(ranks: dict[bytes, int]) -> WordCache:
    encoding = tiktoken.Encoding("byte ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return WordCache(lambda texts: map(encoding.encode_ordinary, texts))
