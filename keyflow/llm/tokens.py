"""Token ids of whole texts, fast: each word is encoded once per task.

A byte-pair tokenizer never merges across the start of a word, so a text's ids
are its words' ids in a row.  Words are cut where that holds for certain, and
frequent ones are remembered; the ids equal those of the library's own
``encode`` without added start and end marks.  A token that the vocabulary adds
whole, like an end mark, is found in the text as well.
"""

from __future__ import annotations

import os
import re
import sys
from struct import pack
from types import ModuleType

import regex
from pyspark import cloudpickle
from tokenizers import Tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUFFIXES = r"'s|'t|'re|'ve|'m|'ll|'d"
#: How each kind of vocabulary splits text into pieces that are merged separately.
BYTE_LEVEL = SUFFIXES + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_ENDS = SUFFIXES + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters whose classes and lower case are the same in every library.
PLAIN = re.compile("[ -~\n¡-įı-ɏ]*")
#: Marks that are a part of their own behind letters.
MARKS = frozenset(".,;:!?")
WORD_START = re.compile(r"(?<=\S)(?= \S)")


def vocabulary(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Ids of words as little-endian bytes, encoded when first met."""

    def __init__(self, encode, remember: int):
        super().__init__()
        self.encode, self.remember = encode, remember

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < self.remember:
            self[word] = ids
        return ids


class _LooseSpace(Exception):
    """A space beside other white space, which belongs to no single word."""


class WordTokenizer:
    """Encodes texts with a vocabulary file, remembering up to ``remember`` words and twice as many parts of words."""

    def __init__(self, path: str, remember: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        self.spaced = self.tokenizer.normalizer is None
        self.pattern = regex.compile(BYTE_LEVEL if self.spaced else WORD_ENDS)
        self.letters = byte_letters()
        self.first = _Words(self._first, 10_000)
        self.later = _Words(self._later, remember)
        self.parts = _Words(self._merged, 2 * remember)

    def _merged(self, part: str) -> bytes:
        spelled = part if part.isascii() and part.isalpha() else part.encode().decode("latin-1").translate(self.letters)
        return _packed([t.id for t in self.tokenizer.model.tokenize(spelled)])

    def _piece(self, piece: str) -> bytes:
        if len(piece) > 200 or not PLAIN.fullmatch(piece) or self.added.search(piece):
            return _packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if not self.spaced:
            piece = piece.lower()
        letters = piece.removeprefix(" ")
        if letters.isalpha():
            return self.parts[piece]
        if letters[:-1].isalpha() and letters[-1] in MARKS:
            return self.parts[piece[:-1]] + self.parts[letters[-1]]
        return b"".join(map(self.parts.__getitem__, self.pattern.findall(piece)))

    def _first(self, word: str) -> bytes:
        if self.spaced and word[-1:].isspace():
            raise _LooseSpace
        return self._piece(word)

    def _later(self, word: str) -> bytes:
        if not self.spaced:
            return self._piece(word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise _LooseSpace
        return self._piece(" " + word)

    def encode(self, text: str) -> bytes:
        """The text's ids, each as four little-endian bytes."""
        words = (text if self.spaced else text.replace("\n", " ")).split(" ")
        try:
            return self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:]))
        except _LooseSpace:
            return b"".join(map(self._piece, WORD_START.split(text)))


def shared_tokenizer(path: str, remember: int = 500_000) -> WordTokenizer:
    """This process's tokenizer for ``path``, with the words it remembers.

    Spark's Python workers outlive their tasks, but load this module anew for
    each; so tokenizers are kept with the interpreter's modules.
    """
    kept = sys.modules.setdefault("_keyflow_tokenizers", ModuleType("_keyflow_tokenizers"))
    name = f"{path}:{remember}"
    if name not in vars(kept):
        vars(kept)[name] = WordTokenizer(path, remember)
    return vars(kept)[name]
