"""Per-word results of a tokenizer, remembered, so that each different word is tokenized once.

Byte-level tokenizers of this family never join characters across the gap before
a single space and a non-space, so a text's result is the sum of its words'.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from typing import Any

_WORD_GAP = re.compile(r" (?=\S)")
_LIMIT = 300_000
_LONGEST = 64
_LAST_LATIN = "\u024f"


class _Spaces(Exception):
    """A run of white space, which must be split with care."""


class WordMemo(dict):
    """Maps a word to ``compute(" " + word)``; :meth:`parts` covers a whole text.

    Line breaks inside a word, and commas and full stops after letters, are tokens of
    their own, so such a word is the sum of its parts. When the memo
    is full, it keeps the words that are met again while it fills once more.

    Texts with one of the tokenizer's special strings are computed in one go,
    because such a string also ends the white space before it.
    """

    def __init__(self, compute: Callable[[str], Any], specials: Iterable[str]):
        super().__init__()
        self.compute, self.specials = compute, tuple(specials)
        self.marks = {m: compute(m) for m in ",.\n"}
        self.starts: dict[str, Any] = {}
        self.old: dict[str, Any] = {}

    def __missing__(self, word: str) -> Any:
        if not word or word[0].isspace():
            raise _Spaces
        value = self.old.get(word)
        if value is None:
            value = self._joined(word, self.__getitem__) or self.compute(" " + word)
        if len(word) <= _LONGEST:
            if len(self) >= _LIMIT:
                self.old = dict(self)
                self.clear()
            self[word] = value
        return value

    def _joined(self, word: str, head: Callable[[str], Any]) -> Any:
        """The sum over a short word's parts, where it has a line break inside or a mark at its end."""
        if len(word) > _LONGEST:
            return None
        line, end, rest = word.partition("\n")
        if line and rest and not line[-1].isspace() and not rest[0].isspace():
            return head(line) + self.marks[end] + self._start(rest)
        letters = word[:-1]
        if word[-1] in ",." and letters.isalpha() and max(letters) <= _LAST_LATIN:
            return head(letters) + self.marks[word[-1]]
        return None

    def _start(self, word: str) -> Any:
        """Like an item, for a word that starts a line."""
        value = self.starts.get(word)
        if value is None:
            value = self._joined(word, self._start) or self.compute(word)
            if len(self.starts) >= _LIMIT // 3:
                self.starts.clear()
            self.starts[word] = value
        return value

    def parts(self, text: str) -> list:
        if any(s in text for s in self.specials):
            return [self.compute(text)]
        first, *words = text.split(" ")
        try:
            return [self.compute(first), *map(self.__getitem__, words)]
        except _Spaces:
            first, *words = _WORD_GAP.split(text)
            return [self.compute(first), *map(self.__getitem__, words)]


def special_strings(tokenizer_json: str) -> list[str]:
    return [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
