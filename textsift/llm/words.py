"""Lower-cased words of texts as arrays of hashes."""

from __future__ import annotations

import re
from hashlib import blake2b
from zlib import crc32

import numpy as np

from textsift.llm.worker import kept_by_worker

_WORD = re.compile(r"[^\W_]+")


class WordHashes(dict):
    """Word to 32-bit hash. Forgets all words when full, which bounds a worker's memory."""

    capacity = 500_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.capacity:
            self.clear()
        value = self[word] = self.hash_of(word.encode("utf-8", "surrogatepass"))
        return value

    @staticmethod
    def hash_of(word: bytes) -> int:
        return crc32(word)


class LongWordHashes(WordHashes):
    """Word to 64-bit hash, which tells apart the words of any corpus."""

    @staticmethod
    def hash_of(word: bytes) -> int:
        return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def words_of(text: str) -> list[str]:
    """Runs of letters and digits, lower-cased."""
    return _WORD.findall(text.lower())


def hashed_words(texts: list[str], hashes: type[WordHashes] = WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (unsigned, 32-bit values in 64 bits by default) of all words in order, and each text's number of words."""
    words = [words_of(t) for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hash_of = kept_by_worker(hashes.__name__, hashes).__getitem__
    return np.fromiter((h for ws in words for h in map(hash_of, ws)), np.uint64, int(counts.sum())), counts
