"""Near duplicates and repeated strings against brute force on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from registry_lake.llm import repeats, simhash


def made_up(seed: int = 5) -> list[str | None]:
    """Random words, with copies, small edits, shared passages and repeated characters."""
    rnd = random.Random(seed)
    text = lambda n: " ".join("".join(rnd.choices("abcdeé", k=rnd.randrange(1, 8))) for _ in range(n))
    passage, base = text(80), text(300)
    docs = [None, "", "", "one", "ONE", "a b", "x" * 1000, "xy " * 300, base, base.upper(), base]
    docs += [base.replace(" ", f" {w} ", 1) for w in ("p", "q", "r")]
    docs += [text(rnd.randrange(60)) + " " + passage[rnd.randrange(100):rnd.randrange(250, 400)] + text(rnd.randrange(60))
             for _ in range(30)]
    return docs + [text(rnd.randrange(1, 200)) for _ in range(30)]


def frame(spark, texts):
    rows = [(i * 3, t, i, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_spans long, component_id string")


def test_near_duplicates_match_brute_force(spark):
    texts = made_up()
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = frame(spark, texts)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == {i * 3: g * 3 for i, g in enumerate(group)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {g * 3 for g in group}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_ball_hashing_links_all_distances(spark):
    rnd = random.Random(2)
    base = [rnd.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << i for i in rnd.sample(range(64), n)) for n in range(5) for b in base]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = {v: i for i, v in enumerate(dict.fromkeys(near))}
    nodes = spark.createDataFrame([(i, signed(v)) for v, i in values.items()], "node long, fingerprint long")
    for radius in (1, 2, 3):
        parent = {i: i for i in values.values()}
        find = lambda x: x if parent[x] == x else find(parent[x])
        for left, right in simhash.near_links(nodes, radius).collect():
            parent[find(left)] = find(right)
        for a, i in values.items():
            for b, j in values.items():
                assert (a ^ b).bit_count() > radius or find(i) == find(j)


def repeated_bytes(texts: list[bytes], length: int) -> list[bytes]:
    places = {}
    for i, t in enumerate(texts):
        for p in range(len(t) - length + 1):
            places.setdefault(t[p:p + length], []).append((i, p))
    gone = [set() for _ in texts]
    for found in places.values():
        if len(found) > 1:
            for i, p in found:
                gone[i].update(range(p, p + length))
    return [bytes(b for p, b in enumerate(t) if p not in g) for t, g in zip(texts, gone)]


def test_repeats_match_brute_force(spark):
    texts = made_up()
    want = repeated_bytes([(t or "").encode() for t in texts], repeats.LENGTH)
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert {i: r.kept for i, r in found.items()} == {i * 3: w for i, w in enumerate(want)}
    assert all(r.n_bytes - r.n_removed == len(r.kept) and (r.n_spans > 0) == (r.n_removed > 0) for r in found.values())
    cleaned = repeats.without_repeats(docs)
    assert cleaned.schema == docs.schema
    assert {r.doc_id: r.text for r in cleaned.collect()} == {
        i * 3: t if t is None else w.decode(errors="ignore") for i, (t, w) in enumerate(zip(texts, want))}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_runs_of_a_common_passage_are_shared_out(spark, monkeypatch):
    # Made up: a passage in most documents, each time after other text; some share a part of that, too.
    rnd = random.Random(8)
    text = lambda n: "".join(rnd.choices("abcdefgh ", k=n))
    passage, lead = text(260), text(150)
    texts = [text(rnd.randrange(200)) + lead[rnd.randrange(150):] * (i % 3 == 0) + passage[:rnd.randrange(150, 260)] + text(90)
             for i in range(150)] + [text(400) for _ in range(20)] + [passage, None]
    want = repeated_bytes([(t or "").encode() for t in texts], repeats.LENGTH)
    docs = frame(spark, texts)
    monkeypatch.setattr(repeats, "SHARE_RUNS", 8)
    common, shares = repeats.common_anchors(repeats.find_runs(docs.select("doc_id", "text")))
    assert common and shares > 5
    assert {r.doc_id: r.kept for r in repeats.remove_repeats(docs).collect()} == {i * 3: w for i, w in enumerate(want)}


def test_rows_without_key_are_kept_whole(spark):
    rows = [(None, "z" * 500), (None, "z" * 500), (1, "y" * 500)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 0), (1, 500)]


def test_near_duplicates_without_keys_stay(spark):
    # Made-up texts: a copy without a key, two rows without keys only, and a repeated row.
    texts = ["a b c d", "e f g h i", "k l m n o p"]
    rows = [(4, texts[0]), (7, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (9, texts[2]), (9, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(4, 4), (7, 4), (None, 4), (None, None), (9, 9)}
    kept = sorted(r.doc_id or 0 for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == [0, 0, 0, 4, 9, 9]


def test_pipeline_keeps_one_of_rows_with_equal_or_no_ids(spark, tmp_path):
    # Made-up texts of random words, each in two rows.
    rnd = random.Random(3)
    texts = [" ".join("".join(rnd.choices("abcde", k=6)) for _ in range(60)) for _ in range(4)]
    ids = [(9, 9), (None, None), (None, 4), (7, 3)]
    rows = [(i, t, "en") for pair, t in zip(ids, texts) for i in pair]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert docs.columns == columns
    assert {(r.doc_id, r.text) for r in docs.collect()} == set(zip((9, None, 4, 3), texts)) and docs.count() == 4
