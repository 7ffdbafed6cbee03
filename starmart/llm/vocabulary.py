"""Token ids of whole texts by a public tokenizer file.

A tokenizer that drops white space never looks across a gap between words, so
the ids of a text are those of its words in turn.  For such files each
distinct word is encoded once per Python worker and remembered; texts for any
other file are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: Distinct words a worker remembers, and the longest one worth remembering.
REMEMBERED = 500_000
LONGEST = 64
ENCODED_AT_ONCE = 1000

#: Letters up to U+00FF and marks: a word whose parts are known.  Marks of
#: contractions and special tokens are left out.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
MARKS = r"!-&(-/:;=?@\[-`{}~"
PLAIN = re.compile(f"([{LETTERS}]+)([{MARKS}]*)")
SMALL_LETTERS = "ªµº" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)


class Remembered(dict):
    """Ids by word; those of a new word are made when they are asked for."""

    def __init__(self, make: Callable[[bytes], bytes]):
        super().__init__()
        self._make = make

    def __missing__(self, word: bytes) -> bytes:
        ids = self._make(word)
        if len(word) <= LONGEST:
            self[word] = ids
        return ids


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """The file ``name`` in ``directory``, by default that of TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _steps(part: dict | None, of: str) -> list[dict]:
    return (part or {}).get(of) or [part or {}]


class TextTokens:
    """Ids of texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            made = json.load(file)
        split = _steps(made["pre_tokenizer"], "pretokenizers")[0]
        #: White space separates words and leaves no token.
        self.drops_spaces = bool(
            split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"] and r"\s+" not in split["pattern"].get("Regex", r"\s+")
        )
        self._lowers = any(x.get("type") == "Lowercase" for x in _steps(made["normalizer"], "normalizers"))
        self._special = tuple(x["content"].encode()[:2] for x in made["added_tokens"])
        # Does it make one piece of letters and another of the marks after them?
        marks = "".join(c for c in map(chr, range(33, 127)) if re.match(f"[{MARKS}]", c))
        pieces = [x for x, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(f"ab{marks}")]
        special = any(re.fullmatch(f"[{LETTERS}]*[{MARKS}]*", x["content"]) for x in made["added_tokens"])
        self._plain_words = self.drops_spaces and self._lowers and pieces == ["ab", marks] and not special
        # How it writes each letter, if that does not depend on those around it.
        written = {c: "".join(x for x, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in SMALL_LETTERS}
        self._plain_words &= self._tokenizer.pre_tokenizer.pre_tokenize_str(SMALL_LETTERS)[0][0] == "".join(written.values())
        self._letters = str.maketrans(written)
        self._tokenize = self._tokenizer.model.tokenize
        self._known = Remembered(self._word)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, word: str) -> bytes:
        """Ids of letters or a mark that the tokenizer does not split."""
        small = word.lower()
        if not small.isascii():
            small = small.translate(self._letters)
        return array("I", [x.id for x in self._tokenize(small)]).tobytes()

    def _word(self, word: bytes) -> bytes:
        """Ids of a word; a plain one skips the steps that would not change it."""
        if self._plain_words:
            if word.isalpha():  # ASCII letters alone
                return self._piece(word.decode())
            if plain := PLAIN.fullmatch(word.decode()):
                letters, marks = plain.groups()
                return self._known[letters.encode()] + self._piece(marks) if marks else self._piece(letters)
        made = self._tokenizer.encode([word.decode()], is_pretokenized=True, add_special_tokens=False)
        return array("I", made.ids).tobytes()

    def __call__(self, text: str) -> bytes:
        if not self.drops_spaces:
            return self._whole(text)
        raw = text.encode()
        if self._lowers and raw.isascii() and not any(x in raw for x in self._special):
            raw = raw.lower()  # fewer distinct words to encode
        if len(self._known) > REMEMBERED:
            self._known.clear()
        return b"".join(map(self._known.__getitem__, raw.split()))


@lru_cache(maxsize=2)
def text_tokens(path: str) -> TextTokens:
    """One encoder for each file and Python worker."""
    return TextTokens(path)
