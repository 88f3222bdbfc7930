"""Splitting text into words and their token ids, for a BPE vocabulary with word ends.

Such a vocabulary never merges across words, so a text's ids are its words' ids in a row. A task
therefore encodes each distinct word once and gathers the rest from flat arrays.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from itertools import groupby

import numpy as np
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

VOCABULARY = "word_bpe_49k.json"

# The vocabulary's own split pattern, after lower-casing.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+"


def _class(kind: str, below: int = 0x110000) -> str:
    """Characters of a Unicode category, as a regex class body of ranges."""
    return _ranges(c for c in range(below) if unicodedata.category(chr(c))[0] == kind)


def _ranges(characters: Iterable[int]) -> str:
    runs = groupby(enumerate(characters), lambda x: x[1] - x[0])
    ends = ([c for _, c in run] for _, run in runs)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in ends)


ANY_SCRIPT = regex.compile(SPLIT.format(L=_class("L"), N=_class("N"), S=r"\s"))
# Below U+0180 (but for the dotted capital I) composition changes nothing and lower-casing maps one
# character to one, so most Latin text takes the faster standard regex.
LATIN = re.compile(SPLIT.format(L=_class("L", 0x180), N=_class("N", 0x180), S=r"\t-\r \x85\xa0"))
BEYOND_LATIN = re.compile("[\u0130\u0180-\U0010ffff]")
# Python's tables lack the newest scripts; the vocabulary's own library splits texts that hold them.
NEWER = re.compile(f"[{_ranges(c for c in range(0x110000) if unicodedata.category(chr(c)) == 'Cn')}]")
LIBRARY_NORMALIZER = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
LIBRARY_SPLITTER = pre_tokenizers.Split(Regex(SPLIT.format(L=r"\p{L}", N=r"\p{N}", S=r"\s")), "removed", invert=True)


def split_words(text: str) -> list[str]:
    """The words of ``text`` as the vocabulary's normaliser and splitter give them."""
    if text.isascii() or not BEYOND_LATIN.search(text):
        return LATIN.findall(text.lower())
    if NEWER.search(text):
        return [word for word, _ in LIBRARY_SPLITTER.pre_tokenize_str(LIBRARY_NORMALIZER.normalize_str(text))]
    # Character by character: str.lower() treats a final sigma differently.
    return ANY_SCRIPT.findall("".join(map(str.lower, unicodedata.normalize("NFC", text))))


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def once(shared: dict, build: Callable):
    """What ``build`` makes of the ``content`` of a broadcast dictionary, once for each Python worker.

    A broadcast value lives as long as the worker that read it, so an encoder and its cache of words
    serve all tasks of that worker. The dictionary holds plain values only: broadcasts, unlike
    functions, are not shipped with this package's code.
    """
    if "built" not in shared:
        shared["built"] = build(shared["content"])
    return shared["built"]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file; ``folder`` defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(folder: str | None = None) -> dict:
    with open(tokenizer_file(VOCABULARY, folder), encoding="utf-8") as f:
        return json.load(f)


def special_tokens(file: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in file["added_tokens"]}


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every (start, count) slice, one slice after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class WordEncoder(dict):
    """Encodes texts word by word; the mapping itself is the cache, word to word number.

    ``encode_word`` gives a word's ids. ``specials`` maps strings that stand for one id wherever
    they occur. The cache starts anew beyond ``max_words`` distinct words, which bounds memory.
    """

    def __init__(self, encode_word: Callable[[str], Iterable[int]], specials: dict[str, int],
                 max_words: int = 1_000_000):
        self.encode_word, self.specials, self.max_words = encode_word, specials, max_words
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        self._reset()

    def _reset(self) -> None:
        self.clear()
        # Arrays that NumPy reads in place, however many words there are.
        self.ids, self.ends = array("I"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self.ids.extend(self.encode_word(word))
        self.ends.append(len(self.ids))
        self[word] = number = len(self.ends) - 2
        return number

    def _words(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return split_words(text)
        words = []
        for part in self.special.split(text):
            # A NUL in front tells a special string from the same text typed as words.
            words += ["\0" + part] if part in self.specials else split_words(part)
        for word in {w for w in words if w[0] == "\0" and w[1:] in self.specials} - self.keys():
            self.ids.append(self.specials[word[1:]])
            self.ends.append(len(self.ids))
            self[word] = len(self.ends) - 2
        return words

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and how many belong to each; a null text has none."""
        if len(self) > self.max_words:
            self._reset()
        numbers = []
        for text in texts:
            words = self._words(text) if text else ()
            numbers.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        ends, ids = np.asarray(self.ends), np.asarray(self.ids)
        words = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        counts = ends[words + 1] - ends[words]
        upto = np.concatenate(([0], np.cumsum(counts)))
        borders = np.cumsum([0, *map(len, numbers)])
        return ids[ragged(ends[words], counts)], np.diff(upto[borders])
