"""Token counts by field and section, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the document has, because tokens reach
across borders. Here the document is encoded once; the tokens' character spans are then joined
with the spans of its sections. A token that crosses a border counts for the section that has most
of its characters, and for the first of them if they have equally many.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from registry_lake.llm.words import once, tokenizer_file

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The library's pattern matcher gives up on white space of about a million characters.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
COUNT_SCHEMA = ("field string, section long, start long, length long, n_tokens long, "
                "doc_tokens long")


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section. Both lists hold rising end positions and cover the same text."""
    starts = np.concatenate(([0], token_ends[:-1]))
    sections = np.minimum(np.searchsorted(section_ends, starts, "right"), len(section_ends) - 1)
    last = np.searchsorted(section_ends, token_ends, "left")
    crossing = np.flatnonzero(last > sections)
    for i in crossing:
        borders = section_ends[sections[i]:last[i]]
        shares = np.diff(np.concatenate(([starts[i]], borders, [token_ends[i]])))
        sections[i] += int(np.argmax(shares))
    return np.bincount(sections, minlength=len(section_ends))


def section_ends(text: str, separator: str) -> np.ndarray:
    """End of each section of ``text``; the separator belongs to the section before it."""
    lengths = np.array([len(s) + len(separator) for s in text.split(separator)])
    lengths[-1] -= len(separator)
    return np.cumsum(lengths[lengths > 0])


def _build(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder, and the length of every token in characters."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    size = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        # Bytes that begin a character: a token that only continues one has no length.
        size[rank] = sum((b & 0xC0) != 0x80 for b in token)
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), size


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text, however long its white space."""
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        # All of it is one piece, but for the last character if something follows.
        end = space.end() - (space.end() < len(text))
        ids += [encoding.encode_to_numpy(text[at:space.start()], disallowed_special=()),
                np.array(encoding._encode_single_piece(text[space.start():end]), np.uint32)]
        at = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def count_tokens(docs: DataFrame, fields: list[str], folder: str | None = None,
                 key: str = "doc_id", separator: str = "\n") -> DataFrame:
    """Tokens of every section of every field, each document being encoded as a whole.

    A document is its ``fields`` joined by ``separator``, which also ends the sections within a
    field. Returns ``key``, the ``field``, the ``section``'s number there (from 0), its ``start``
    in the document and ``length`` in characters, its ``n_tokens``, and ``doc_tokens``, which is
    their sum over the document. Null fields count as empty, and empty ones have no section but
    the separator that follows them. Repeated rows give repeated results. Nothing is shuffled.
    """
    with open(tokenizer_file(RANKS, folder), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"content": f.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, size = once(shared.value, _build)
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                out = [[] for _ in range(7)]
                columns = [c.to_pylist() for c in batch.columns]
                for id_, *texts in zip(*columns):
                    texts = [t or "" for t in texts]
                    texts[:-1] = [t + separator for t in texts[:-1]]
                    ends = [section_ends(t, separator) for t in texts]
                    before = np.cumsum([0, *map(len, texts)])
                    all_ends = np.concatenate([e + b for e, b in zip(ends, before)])
                    if not len(all_ends):
                        continue
                    ids = encode(encoding, "".join(texts))
                    counts = attribute(np.cumsum(size[ids]), all_ends)
                    starts = np.concatenate(([0], all_ends[:-1]))
                    out[0] += [id_] * len(all_ends)
                    out[1] += [f for f, e in zip(fields, ends) for _ in e]
                    out[2] += [i for e in ends for i in range(len(e))]
                    out[3] += starts.tolist()
                    out[4] += (all_ends - starts).tolist()
                    out[5] += counts.tolist()
                    out[6] += [len(ids)] * len(all_ends)
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(out, [batch.schema.field(0).type, pa.string(), *[pa.int64()] * 5])],
                    [key, *(c.split()[0] for c in COUNT_SCHEMA.split(", "))])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, *fields).mapInArrow(run, f"`{key}` {kind}, {COUNT_SCHEMA}")
