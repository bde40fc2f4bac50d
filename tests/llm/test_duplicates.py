"""Duplicate search against brute force, on made-up texts with odd rows among them."""

import hashlib
import random
import re

import pyarrow as pa

from cyclescope.llm import near, repeats
from cyclescope.llm.components import components
from cyclescope.llm.exact import directory, exact_duplicates

LOWER = {c: c + 32 for c in range(65, 91)}


def prose(words, seed, vocabulary=4000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def edited(text, seed, edits):
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"x{draw.random()}"
    return " ".join(words)


def corpus():
    base, other = prose(200, 1), prose(300, 2)
    texts = [None, "", " \n ", "one two", "ONE two", "one two", "a " * 400, "a " * 130, prose(30_000, 3)]
    texts += [edited(base, i, i % 12) for i in range(60)] + [base] * 20
    texts += [prose(80, i) + " " + " ".join(other.split()[i:i + 120]) for i in range(10, 20)]
    texts += [prose(40, 99) + "\n" + prose(200, 100 + i) for i in range(10)]
    random.Random(5).shuffle(texts)
    return list(enumerate(texts))


def test_exact_duplicates(docs):
    rows = corpus()
    got = {r.doc_id: r for r in exact_duplicates(docs(rows), bucket_keys=4).collect()}
    same = {}
    for i, text in rows:
        same.setdefault(text or "", []).append(i)
    assert len(got) == len(rows)
    for text, ids in same.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(docs([])).count() == 0


def test_exact_duplicates_with_null_and_repeated_ids(docs):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c"), (2, "d"), (None, None), (3, "")]
    got = sorted((r.text_sha256[:4], r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_duplicates(docs(rows)).collect())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()[:4]
    assert got == sorted([
        (sha("a"), 0, 1, 3, False), (sha("a"), 1, 1, 3, False), (sha("a"), 1, 1, 3, True), (sha("b"), 0, 0, 2, False),
        (sha("b"), 0, 0, 2, True), (sha("c"), 2, 2, 1, True), (sha("d"), 2, 2, 1, True), (sha(""), 0, 3, 2, False),
        (sha(""), 3, 3, 2, True)])


def test_directory_splits_until_buckets_fit(spark):
    keys = spark.range(3000).selectExpr("xxhash64(id) AS key").union(
        spark.range(500).selectExpr("id * 1000 AS key"))
    slots, bits = directory(keys, 100)
    assert slots.count() == 2**bits == slots.select("slot").distinct().count()
    held = keys.selectExpr(f"shiftrightunsigned(key, {64 - bits}) AS slot").join(slots, "slot").groupBy(
        "bucket", "depth").count().collect()
    assert sum(r["count"] for r in held) == 3500
    assert all(r["count"] <= 100 or r.depth == bits for r in held)


def near_truth(rows):
    sets, root = {}, {}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        own = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[i] = i
        for j, other in sets.items():
            if own and other and 100 * len(own & other) >= 75 * len(own | other):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
        sets[i] = own
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_shingle_sets_hold_each_shingle_once_in_order():
    texts = [None, "", " \n ", "one", "one two", "ONE\ttwo", "a " * 400, "a b " * 50, prose(500, 1, vocabulary=3), prose(2000, 2)]
    sets = near.shingle_sets(pa.array(texts, pa.string()))
    for text, found in zip(texts, sets, strict=True):
        words = (text or "").lower().split()
        runs = {tuple(words[i:i + near.SHINGLE]) for i in range(max(1, len(words) - near.SHINGLE + 1))} if words else set()
        assert len(found) == len(runs)
        assert (found[1:] > found[:-1]).all()
    assert sets[4].tolist() == sets[5].tolist()
    assert near.shingle_sets(pa.array([], pa.string())) == []


def test_near_duplicates(docs, monkeypatch):
    rows = corpus()
    expected = near_truth(rows)
    assert {r[0]: tuple(r)[1:] for r in near.near_duplicates(docs(rows)).collect()} == expected
    monkeypatch.setattr(near, "BLOCK_ROWS", 7)  # groups are compared block by block
    assert {r[0]: tuple(r)[1:] for r in near.near_duplicates(docs(rows)).collect()} == expected
    assert near.near_duplicates(docs([])).count() == 0


def test_repeated_passages(docs):
    rows = corpus()
    seen, expected = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - repeats.WINDOW + 1):
            if seen.setdefault(tuple(words[k:k + repeats.WINDOW]), i) < i:
                gone[k:k + repeats.WINDOW] = [True] * repeats.WINDOW
        kept = " ".join(x for x, y in zip(words, gone) if not y)
        expected[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(docs(rows)).collect()} == expected
    assert sum(x[1] for x in expected.values()) > 5000
    assert repeats.remove_repeats(docs([])).count() == 0


def test_repeated_passages_with_null_and_repeated_ids(docs):
    shared, own = prose(60, 1), [prose(20 * i, 10 + i) for i in range(9)]
    rows = [(1, f"{shared} {own[1]}"), (2, f"{own[2]} {shared}"), (2, f"{own[2]} {shared}"),
            (3, f"{own[8]} {shared}"), (3, f"{shared} {own[3]}"), (None, f"{own[4]} {shared}"), (None, None), (None, own[1])]
    got = sorted(((r.doc_id or 99, r.n_words, r.n_removed) for r in repeats.remove_repeats(docs(rows)).collect()))
    assert got == [(1, 80, 0), (2, 100, 60), (2, 100, 100), (3, 120, 60), (3, 220, 60), (99, 0, 0), (99, 20, 0), (99, 140, 60)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500 - i, 7) for i in range(20)]
    edges = spark.createDataFrame(chain + star + star + [(3, 3)], "node bigint, other bigint")
    assert {tuple(r) for r in components(edges).collect()} == (
        {(i, 100) for i in range(101, 141)} | {(500 - i, 7) for i in range(20)})
