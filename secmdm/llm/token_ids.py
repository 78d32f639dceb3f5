"""Token ids of whole texts as flat arrays, with the tokenizers library."""

from __future__ import annotations

import re
import sys
from array import array
from functools import lru_cache
from string import punctuation

from tokenizers import Tokenizer

from secmdm.llm.memo import Memo

#: Characters at which ``str.split`` cuts but vocabularies do not see white space.
SEPARATORS = "\x1c\x1d\x1e\x1f"

#: Latin and Cyrillic letters: they join with no letter beside them, and their case does not depend on it.
LETTERS = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x250), *range(0x400, 0x460)) if chr(c).isalpha()]


def id_type(library: Tokenizer) -> str:
    """The numpy type of stored ids: 16 bits if every id fits, else 32."""
    return "<u2" if library.get_vocab_size() <= 1 << 16 else "<u4"


class TokenEncoder:
    """Encodes texts to the bytes of little-endian unsigned ids, of 16 bits if the vocabulary allows.

    Where a vocabulary drops white space and never looks across it, a text's ids are those of its
    words in turn, so each distinct word is encoded once per worker. Otherwise whole texts go to the
    library. Where it splits off punctuation at the end of a word or drops its case, words that differ in
    these alone are encoded once. Words of Latin and Cyrillic letters go straight to the vocabulary's merges,
    where the library spells each letter alike in every word.
    """

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.dtype = id_type(self.library)
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.words = Memo(self._encode_word, 350_000)
        self.by_word = self._drops_white_space()
        self.endings = "".join(c for c in punctuation if self._splits_off(c))
        self.spelling = {ord(c): spelt for c in LETTERS if (spelt := self._spell(c))}
        self.is_plain = re.compile(f"[{''.join(map(chr, self.spelling))}]+").fullmatch if self._spells_by_letter() else lambda word: None
        self.drops_case = all(self._encode(s) == self._encode(s.lower()) for s in ("WORD", "Ab", "It'S", "A1B"))

    def _encode(self, text: str) -> bytes:
        return self._stored(self.library.encode(text, add_special_tokens=False).ids)

    def _stored(self, numbers: list[int]) -> bytes:
        ids = array("H" if self.dtype == "<u2" else "I", numbers)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def _spell(self, letter: str) -> str | None:
        """What the merges get to see of a letter; None if it becomes several letters or none."""
        normal = self.library.normalizer.normalize_str(letter) if self.library.normalizer else letter
        if len(normal) != 1 or not self.library.pre_tokenizer:
            return None
        return "".join(piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal))

    def _merge(self, word: str) -> bytes:
        return self._stored([token.id for token in self.library.model.tokenize(word.translate(self.spelling))])

    def _spells_by_letter(self) -> bool:
        samples = ("a", "word", "WORD", "qzxv", "internationally", "\u00e9t\u00e9", "\u00c9cole", "stra\u00dfe", "\u0441\u043b\u043e\u0432\u043e")
        return bool(self.spelling) and not any(s.isalpha() for s in self.specials) and all(self._encode(s) == self._merge(s) for s in samples)

    def _drops_white_space(self) -> bool:
        samples = ["It's", "a1", "b,c", "B."]
        return (not any(len(s.split()) != 1 or s != s.strip() for s in self.specials)
                and all(self._encode(a + gap + b) == self._encode(a) + self._encode(b)
                        for gap in (" ", "  ", "\n", "\t \r\n", " ") for a in samples for b in samples)
                and self._encode(" \n") == b"")

    def _splits_off(self, mark: str) -> bool:
        """Whether marks at the end of a word are encoded apart from it."""
        return all(self._encode(word + end) == self._encode(word) + self._encode(end)
                   for word in ("a", "word", "it's", "9", "é") for end in (mark, 3 * mark, mark + ".", "!" + mark))

    def _encode_word(self, word: str) -> bytes:
        stem = word.rstrip(self.endings)
        ending = word[len(stem):]
        plain = self.is_plain(stem)
        if not (plain or stem.isascii() and stem[-1:].isalnum()):  # other letters can join with what follows them
            return self._encode(word)
        if self.drops_case:
            stem = stem.lower()
        if plain and stem == word:
            return self._merge(word)
        if stem == word or any(s.lower() in word.lower() for s in self.specials):
            return self._encode(word)
        return self.words[stem] + (self.words[ending] if ending else b"")

    def encode(self, text: str) -> bytes:
        if self.by_word and not any(s in text for s in SEPARATORS):
            return b"".join(map(self.words.take_over().__getitem__, text.split()))
        return self._encode(text)


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> TokenEncoder:
    """One encoder per worker process, kept between tasks."""
    return TokenEncoder(vocabulary)
