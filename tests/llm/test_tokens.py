"""BPE, packing and section counts against the tokenizers and tiktoken libraries."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from registry_lake.llm import bpe, packing, token_spans, words

# Made-up texts: special tokens, several scripts, odd white space, long and empty ones.
TEXTS = ["", None, "It's the shop's 3rd, we'll see...", "<|endoftext|>x<|startoftext|>", "a\x85b\xa0c\x1cd",
         "ΟΔΟΣ ΑΣ. İstanbul", "日本語テスト１２３ ½²", "é é ẞ", "ab" * 5000, "the\n\n\nend\n", "the\n\n\nend\n", "🙂🙂"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], words.VOCABULARY))


@pytest.fixture(scope="module")
def encoder():
    return bpe._build(words.read_vocabulary())[0]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns named like results must not get in the way.
    rows = [(i, t, "x", 7, 8) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens long, start int")


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(max_codepoint=0x24F), max_size=60))
def test_words_and_merges_match_the_library(library, encoder, text):
    assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoding_round_trip(docs, library):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids
        want[i] = len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))
    assert {r.doc_id: tuple(r)[1:] for r in bpe.encode_texts(docs).collect()} == want
    assert bpe.encode_texts(docs.limit(0)).count() == 0


def test_packing_places_every_id_once(docs, library):
    pieces = packing.pack_documents(docs.unionByName(docs.withColumn("doc_id", docs.doc_id + 100))).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        by_doc[p.doc_id].append((p.start, ids))
        by_sequence[p.sequence_id].append((p.offset, len(ids), p.window))
        assert p.length == len(ids)
    for i, t in [*enumerate(TEXTS), *((i + 100, t) for i, t in enumerate(TEXTS))]:
        want = library.encode(t or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        assert sum((ids for _, ids in sorted(by_doc[i])), []) == want
    for parts in by_sequence.values():
        end = 0
        for offset, length, window in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
    assert packing.pack_documents(docs.limit(0)).count() == 0


@given(st.lists(st.integers(1, 5000), max_size=200))
def test_windows_are_full(lengths):
    windows = packing.pack(lengths)
    assert sum(length for _, pieces in windows for _, _, length in pieces) == sum(lengths)
    short = [size for size, pieces in windows if sum(p[2] for p in pieces) < size]
    assert len(short) <= 1 and all(size == packing.TIERS[0] for size in short)


def test_steps_are_balanced():
    sizes = [2048] * 70 + [256] * 41 + [1024] * 9
    dealt, tokens = packing.deal_steps(sizes, 8192), defaultdict(int)
    for size, step in zip(sizes, dealt):
        tokens[step] += size
    assert max(tokens.values()) - min(tokens.values()) <= 256


def test_sections_share_out_all_tokens(docs):
    rows = token_spans.count_tokens(docs, ["source", "text"]).collect()
    encoding = token_spans._build(open(words.tokenizer_file(token_spans.RANKS), "rb").read())[0]
    total = defaultdict(int)
    for r in rows:
        total[r.doc_id] += r.n_tokens
    assert total == {i: len(encoding.encode_ordinary("x\n" + (t or ""))) for i, t in enumerate(TEXTS)}
    of_text = sorted((r.section, r.start, r.length) for r in rows if r.doc_id == 9 and r.field == "text")
    assert of_text == [(0, 2, 4), (1, 6, 1), (2, 7, 1), (3, 8, 4)]


def test_crossing_tokens_go_to_the_larger_part():
    # Tokens end at 3, 7, 8, 12; sections at 4, 8, 10, 12. The second token has most of section 1;
    # the last one is split evenly and goes to the first of its sections.
    assert token_spans.attribute(np.array([3, 7, 8, 12]), np.array([4, 8, 10, 12])).tolist() == [1, 2, 1, 0]
