"""BPE encoding by backtracking over longest matches, and decoding through an offset table.

Repeated merging looks at a word again after every merge. Here an Aho-Corasick automaton first
gives the longest token that starts at each position. The encoder takes it, checks against the
merge rules that it may stand beside the token before it, and steps back to a shorter token where
it may not. Each position fails at most once, so the time grows with the length of the word, and
the ids are exactly those that merging gives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from registry_lake.llm.words import (
    WordEncoder,
    byte_characters,
    once,
    ragged,
    read_vocabulary,
    special_tokens,
)

WORD_END = "</w>"
ENCODED_SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class BacktrackingEncoder:
    """Exact BPE ids of single words, from a vocabulary's tokens and ranked merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.pair = {}    # (left id, right id) -> id of the merged token
        self.parts = {}   # merged id -> (left id, right id)
        for left, right in merges:
            ids = vocabulary[left], vocabulary[right]
            merged = vocabulary[left + right]
            self.pair[ids] = merged
            self.parts[merged] = ids
        # Ids must rise with the rank of the merge that makes them: comparing ids then tells
        # which of two tokens merging makes first.
        made = list(self.pair.values())
        if made != sorted(set(made)):
            raise ValueError("token ids do not follow the order of the merges")
        self.characters = byte_characters()
        self.length, self.matches = {}, ahocorasick.Automaton()
        tokens = {self._spelled(token): id_ for token, id_ in vocabulary.items()}
        for spelled, id_ in tokens.items():
            self.length[id_] = len(spelled)
            self.matches.add_word(spelled, (len(spelled), id_))
        self.matches.make_automaton()
        # The longest token that is a proper prefix of each token.
        self.shorter = {
            id_: next((tokens[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in tokens), None)
            for s, id_ in tokens.items()
        }
        self.compatible: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _spelled(token: str) -> str:
        """A token with its word end folded into the last character, so lengths count bytes."""
        if token.endswith(WORD_END) and token != WORD_END:
            token = token[: -len(WORD_END)]
            return token[:-1] + chr(ord(token[-1]) + 0x1000)
        return token

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side."""
        known = self.compatible.get((left, right))
        if known is None:
            known = self.compatible[left, right] = self._may_follow(left, right)
        return known

    def _may_follow(self, left: int, right: int) -> bool:
        # Undo merges from the last one on; at each state the two tokens at the border must not
        # have merged before the tokens that now cover them were made.
        limit = float("inf")
        while True:
            if self.pair.get((left, right), limit) < limit:
                return False
            if left in self.parts and (left > right or right not in self.parts):
                limit, left = left, self.parts[left][1]
            elif right in self.parts:
                # At equal rank the pair further left merges first.
                limit, right = right + 1, self.parts[right][0]
            else:
                return True

    def __call__(self, word: str) -> list[int]:
        spelled = [self.characters[b] for b in word.encode()]
        spelled[-1] = chr(ord(spelled[-1]) + 0x1000)
        n = len(spelled)
        longest = [(0, -1)] * n
        for end, match in self.matches.iter("".join(spelled)):
            start = end - match[0] + 1
            if match > longest[start]:
                longest[start] = match
        ids: list[int] = []
        open_, at = [True] * (n + 1), 0
        token = longest[0][1]
        while at < n:
            end = at + self.length[token]
            if open_[end] and (not ids or self.may_follow(ids[-1], token)):
                ids.append(token)
                at = end
                token = longest[at][1] if at < n else -1
            elif (shorter := self.shorter[token]) is not None:
                token = shorter
            else:
                # Nothing fits here: close the position and shorten the token before it.
                open_[at] = False
                token = ids.pop()
                at -= self.length[token]
        return ids


class OffsetTable:
    """Strings by id in one byte array with offsets; rendering ids is one gather."""

    def __init__(self, strings: list[str]):
        encoded = [s.encode() for s in strings]
        self.bytes = np.frombuffer(b"".join(encoded), np.uint8)
        self.length = np.array(list(map(len, encoded)), np.int64)
        self.start = np.cumsum(self.length) - self.length

    def render(self, ids: np.ndarray) -> bytes:
        return self.bytes[ragged(self.start[ids], self.length[ids])].tobytes()


def decoding_table(file: dict) -> OffsetTable:
    """Decoded text of each id: without a decoder of its own, tokens joined by one space."""
    tokens = {id_: token for token, id_ in file["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"] for t in file["added_tokens"]}
    return OffsetTable([tokens.get(i, "") + " " for i in range(max(tokens) + 1)])


def _build(file: dict) -> tuple[WordEncoder, OffsetTable, OffsetTable]:
    """The encoder, the decoding table and a table of the ids in decimal."""
    merges = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
    encoder = BacktrackingEncoder(file["model"]["vocab"], merges)
    decoded = decoding_table(file)
    return (WordEncoder(encoder, special_tokens(file)), decoded,
            OffsetTable([f"{i} " for i in range(len(decoded.length))]))


def encode_texts(docs: DataFrame, folder: str | None = None, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode and decode every text: its number of ids and digests of the ids and the round trip.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by a space) and
    ``decoded_sha256``. A null or empty text has no ids; both digests are then those of an empty
    string. Repeated rows give repeated results; other columns are ignored. Nothing is shuffled.
    """
    # The vocabulary has a fixed size of a few megabytes.
    shared = docs.sparkSession.sparkContext.broadcast({"content": read_vocabulary(folder)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoded, decimal = once(shared.value, _build)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                ids, counts = encoder.encode(batch.column(1).to_pylist())
                each = np.split(ids, np.cumsum(counts)[:-1])
                yield pa.record_batch([
                    batch.column(0), pa.array(counts, pa.int64()),
                    pa.array([sha(decimal.render(x)[:-1]) for x in each], pa.string()),
                    pa.array([sha(decoded.render(x)[:-1]) for x in each], pa.string()),
                ], [key, *(c.split()[0] for c in ENCODED_SCHEMA.split(", "))])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {ENCODED_SCHEMA}")
