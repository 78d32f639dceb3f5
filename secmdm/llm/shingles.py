"""Word n-grams of whole texts as 64-bit numbers."""

from __future__ import annotations

import regex
import numpy as np
import xxhash

from secmdm.llm.memo import Memo

#: What is left out of a word before it is compared: everything that is no letter and no digit.
NOT_IN_WORDS = regex.compile(r"[^\p{L}\p{M}\p{N}]+")

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def plain_word(word: str) -> str:
    """A word as it is compared: lower case, letters and digits only."""
    return NOT_IN_WORDS.sub("", word.lower())


def _word_number(word: str) -> int:
    plain = plain_word(word)
    return xxhash.xxh64_intdigest(plain) | 1 if plain else 0


_numbers = Memo(_word_number)


def word_numbers(words: list[str]) -> np.ndarray:
    """A number for each word; 0 for words without a letter or digit."""
    return np.fromiter(map(_numbers.take_over().__getitem__, words), np.uint64, len(words))


def ngram_numbers(numbers: np.ndarray, n: int) -> np.ndarray:
    """A number for each run of ``n`` words in turn; the whole text's number if it has fewer words."""
    n = min(n, len(numbers))
    if n == 0:
        return numbers
    last = len(numbers) - n + 1
    out = numbers[:last].copy()
    for k in range(1, n):
        out ^= out >> _SHIFT
        out *= _MIX
        out += numbers[k:last + k]
    out ^= out >> _SHIFT
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out


def shingle_set(text: str, n: int = 5) -> np.ndarray:
    """The distinct word n-grams of a text, sorted. Case and punctuation do not count."""
    numbers = word_numbers(text.split())
    return np.unique(ngram_numbers(numbers[numbers != 0], n))
