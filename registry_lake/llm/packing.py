"""Packing tokenised documents into training windows of several context sizes.

Each document is cut into whole windows of the longest context; what is left goes to the shortest
tier that holds it. Every tier's windows are opened by their own documents, longest first, and
their gaps are filled with documents of shorter tiers, whole where one fits and cut where none
does. So windows are full, and only the last one of each million tokens needs padding. Finished windows are
dealt to training steps of nearly equal size.

Windows are packed where the documents lie, task by task, so nothing is shuffled: at any size, the
padding is one short window for each million tokens or task.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from registry_lake.llm.words import (
    VOCABULARY,
    WordEncoder,
    byte_characters,
    once,
    tokenizer_file,
)

TIERS = (256, 512, 1024, 2048)
END_OF_TEXT = 1
STEP_TOKENS = 65_536
# Documents wait for a good fit until a task holds this many tokens.
POOL_TOKENS = 1_000_000
PIECE_SCHEMA = ("start long, length long, ids binary, doc_tokens long, sequence_id long, "
                "offset long, window int, step long")


class Pool:
    """Document tails by length, with the longest one up to a limit found in constant time."""

    def __init__(self):
        self.by_length, self.lengths, self.tokens = defaultdict(list), 0, 0

    def add(self, doc: int, start: int, length: int) -> None:
        self.by_length[length].append((doc, start))
        self.lengths |= 1 << length
        self.tokens += length

    def longest(self, limit: int) -> int:
        """The longest length held that is at most ``limit``, or 0."""
        return max(0, (self.lengths & ((2 << limit) - 1)).bit_length() - 1)

    def take(self, length: int) -> tuple[int, int, int]:
        doc, start = self.by_length[length].pop()
        if not self.by_length[length]:
            self.lengths &= ~(1 << length)
        self.tokens -= length
        return doc, start, length


def fill_window(pool: Pool, size: int) -> list[tuple[int, int, int]]:
    """Pieces (document, start, length) that fill ``size`` tokens, as far as the pool goes."""
    pieces, gap = [], size
    while gap and pool.tokens:
        if length := pool.longest(gap):
            piece = pool.take(length)
        else:
            # All that is left is longer than the gap: cut the shortest.
            doc, start, length = pool.take((pool.lengths & -pool.lengths).bit_length() - 1)
            piece = doc, start, gap
            pool.add(doc, start + gap, length - gap)
        pieces.append(piece)
        gap -= piece[2]
    return pieces


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list]]:
    """Windows (context size, pieces) that hold every token of documents of these lengths once."""
    top, pool, windows = tiers[-1], Pool(), []
    for doc, length in enumerate(lengths):
        whole = length - length % top
        windows += [(top, [(doc, start, top)]) for start in range(0, whole, top)]
        if length > whole:
            pool.add(doc, whole, length - whole)
    for i in range(len(tiers) - 1, -1, -1):
        own = tiers[i - 1] if i else 0  # longer tails than this belong to the tier
        while pool.tokens >= tiers[i] and pool.lengths >> (own + 1):
            windows.append((tiers[i], fill_window(pool, tiers[i])))
    # Too few tokens are left for the tier they belong to: take the largest windows they fill.
    while pool.tokens:
        size = max((t for t in tiers if t <= pool.tokens), default=tiers[0])
        windows.append((size, fill_window(pool, size)))
    return windows


def deal_steps(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each window: the longest first, each to the step with the fewest tokens."""
    steps = [(0, i) for i in range(max(1, round(sum(sizes) / step_tokens)))]
    dealt = [0] * len(sizes)
    for window in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, step = heapq.heappop(steps)
        dealt[window] = step
        heapq.heappush(steps, (tokens + sizes[window], step))
    return dealt


def _build(content: str) -> WordEncoder:
    tokenizer = Tokenizer.from_str(content)
    spelling = dict(enumerate(byte_characters()))
    specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> list[int]:
        if not (word.isascii() and word.isprintable()):
            word = word.encode().decode("latin-1").translate(spelling)
        return [t.id for t in tokenize(word)]

    return WordEncoder(encode, specials)


def pack_documents(docs: DataFrame, folder: str | None = None, key: str = "doc_id",
                   text: str = "text", tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Tokenise every text, end it with ``END_OF_TEXT`` and pack all of them into windows.

    Returns one row for each piece of a document: ``key``, ``start`` and ``length`` in the
    document's ids, the ``ids`` themselves (unsigned 32-bit little-endian), ``doc_tokens``, the
    window's ``sequence_id`` and size (``window``), the piece's ``offset`` there, and the training
    ``step``. Each id lies in exactly one piece. A null or empty text is one end mark. Repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    with open(tokenizer_file(VOCABULARY, folder), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"content": f.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once(shared.value, _build)
        base = TaskContext.get().partitionId() << 33
        sequences = steps = 0

        def packed(keys: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequences, steps
            windows = pack(list(map(len, ids)), tiers)
            dealt = deal_steps([size for size, _ in windows], step_tokens)
            rows = []
            for (size, pieces), step in zip(windows, dealt):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((keys[doc], start, length, ids[doc][start:start + length].tobytes(),
                                 len(ids[doc]), base + sequences, offset, size, base + steps + step))
                    offset += length
                sequences += 1
            steps += max(dealt) + 1
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        names, types = None, None
        keys, ids, waiting = [], [], 0
        for whole in batches:
            names = [key, *(c.split()[0] for c in PIECE_SCHEMA.split(", "))]
            types = [whole.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(),
                     pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                flat, counts = encoder.encode(batch.column(1).to_pylist())
                end = np.array([END_OF_TEXT], np.uint32)
                ids += [np.concatenate((x, end)) for x in np.split(flat, np.cumsum(counts)[:-1])]
                keys += batch.column(0).to_pylist()
                waiting += len(flat) + batch.num_rows
                if waiting >= POOL_TOKENS:
                    yield packed(keys, ids)
                    keys, ids, waiting = [], [], 0
        if keys:
            yield packed(keys, ids)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {PIECE_SCHEMA}")
