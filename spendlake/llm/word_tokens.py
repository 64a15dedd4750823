"""Token ids of texts by a tokenizer whose tokens never span white space.

The tokenizer is a definition file of the tokenizers library. Workers remember the ids of words that
they have seen, so most words of a text cost one look-up.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from typing import Callable
from unicodedata import is_normalized

TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words whose ids a worker remembers: some 20 MB.
CACHED_WORDS = 100_000
#: Marks that often end a word.
MARKS = frozenset(".,;:!?")


class _Letters(dict):
    """The characters that the tokenizer's model reads for a letter, by code point."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        plain = self.tokenizer.normalizer.normalize_str(chr(letter))
        self[letter] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return self[letter]


class Words(dict):
    """Packed ids by word. The tokenizer lets no token span white space, so words stand alone.

    Within a word, it takes a run of letters as a whole, and a mark after it by itself. Such runs
    go straight to its model; its patterns, which take most of the time, see other words only.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.model = self.tokenizer.model
        self.letters = _Letters(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in MARKS and _is_letters(word[:-1]):
            packed = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha():
            packed = array("I", [t.id for t in self.model.tokenize(word.lower())]).tobytes()
        elif _is_letters(word):
            packed = array("I", [t.id for t in self.model.tokenize(word.translate(self.letters))]).tobytes()
        else:
            packed = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 100:
            self[word] = packed
        return packed


def _is_letters(word: str) -> bool:
    """Whether a word is letters only, and stays so when it is composed and in lower case."""
    return word.lower().isalpha() and is_normalized("NFC", word)


@lru_cache(maxsize=1)
def _words(definition: str) -> Words:
    """A worker keeps the tokenizer and its cache for its next tasks."""
    return Words(definition)


def token_ids(definition: str) -> Callable[[str], bytes]:
    """A function that turns a text into its token ids, as little-endian 32-bit numbers."""
    words = _words(definition)
    return lambda text: b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's definition, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        return file.read()
