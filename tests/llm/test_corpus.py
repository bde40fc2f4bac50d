"""The other corpus operators, on rows made up for the tests."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cyclescope.llm import contamination, packing, preferences, records, sharding, token_totals, tokens, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), records.TOKENIZER)
ODD = [(0, None), (1, ""), (2, " \n"), (3, "Ünïcode, don't <|endoftext|> stop\x0b 42!"), (4, "same text"),
       (5, "same text"), (6, "long " * 30_000)]


def prose(words, seed):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(words))


def test_contamination(spark, docs, monkeypatch):
    items = [(i, prose(25, 100 + i)) for i in range(8)] + [(8, "just three words"), (9, None), (10, "?!"), (3, prose(12, 7))]
    rows = ODD + [(10 + i, prose(50, i) + " " + " ".join(items[i % 9][1].split()[i % 5:]).upper() + "! " + prose(9, i))
                  for i in range(30)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    lower = {c: c + 32 for c in range(65, 91)}
    read = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (x or "").translate(lower))
    sought = collections.defaultdict(set)
    for item, text in items:
        words = read(text)
        size = min(len(words), contamination.WINDOW)
        for k in range(len(words) - size + 1 if words else 0):
            sought[tuple(words[k:k + size])].add(item)
    expected = {}
    for i, text in rows:
        words, found = read(text), set()
        hit = [False] * len(words)
        for size in {len(x) for x in sought}:
            for k in range(len(words) - size + 1):
                if own := sought.get(tuple(words[k:k + size])):
                    found |= own
                    hit[k:k + size] = [True] * size
        expected[i] = (len(words), sum(hit), sorted(map(str, found)))
    for block in (contamination.BLOCK_BYTES, 500):  # one pass, then several
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
        got = contamination.find_contamination(docs(rows), benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == expected
    assert max(r.longest_match for r in got) == 25
    assert contamination.find_contamination(docs([]), benchmark).count() == 0
    assert not any(r.contaminated for r in contamination.find_contamination(docs(rows), benchmark.limit(0)).collect())


def test_longest_runs():
    draw = np.random.default_rng(5)
    for _ in range(200):
        texts, items = (np.r_[draw.integers(0, 3, draw.integers(1, 30)), 0] for _ in range(2))
        expected = []
        for i in range(len(texts)):
            best = 0
            for j in range(len(items)):
                k = 0
                while i + k < len(texts) and j + k < len(items) and texts[i + k] == items[j + k] > 0:
                    k += 1
                best = max(best, k)
            expected.append(best)
        assert contamination.longest_runs(texts, items).tolist() == expected


def test_contamination_by_one_repeated_word(spark, docs):
    benchmark = spark.createDataFrame([(1, "so " * 10_000), (2, "so " * 9), (3, "so it goes")], "item_id bigint, text string")
    rows = [(1, "so " * 10_000), (2, "well " + "so " * 20 + "it goes"), (3, "so " * 8)]
    got = {r.doc_id: r for r in contamination.find_contamination(docs(rows), benchmark).collect()}
    assert [(got[i].n_hit, got[i].item_ids, got[i].longest_match) for i in (1, 2, 3)] == [
        (10_000, ["1", "2"], 10_000), (22, ["1", "2", "3"], 20), (0, [], 0)]
    assert [tuple(x) for x in got[2].spans] == [(1, 23)]


def test_sharding(spark, docs, tmp_path):
    rows = ODD + [(None, "no id"), (None, "no id")] + [(i, "x" * (i % 700)) for i in range(100, 2000)]
    got = sharding.shard_documents(docs(rows), str(tmp_path / "map")).collect()
    assert len(got) == len(rows)
    places = collections.defaultdict(list)
    for r in got:
        places[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert {r.doc_id: r.text_crc32 for r in got}[4] == zlib.crc32(b"same text")
    slot_map = sharding.load_map(spark, str(tmp_path / "map"))
    grown = sharding.rebalanced(slot_map, [1000] * sharding.SLOTS, sharding.SHARDS + 1)
    assert grown.count(sharding.SHARDS) == sharding.SLOTS // (sharding.SHARDS + 1)
    assert sharding.shard_documents(docs([]), str(tmp_path / "none")).count() == 0


def test_bucket_boundaries_are_optimal():
    histogram = {3: 50, 4: 1, 7: 20, 9: 30, 15: 4, 16: 8}
    padded = lambda ends: sum(n * min(e for e in ends if e >= x) for x, n in histogram.items())
    for buckets in range(1, 8):
        best = min(padded([*c, 16]) for k in range(buckets) for c in itertools.combinations([3, 4, 7, 9, 15], min(k, 5)))
        got = packing.boundaries(histogram, buckets)
        assert padded(got) == best and len(got) <= buckets and got == sorted(got)


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    rows = ODD + [(None, "no id")] * 2 + [(i, prose(i * 37 % 400, i)) for i in range(100, 400)]
    got = packing.pack(docs(rows), TOKENIZER, context=512, buckets=4, batch_tokens=2048).collect()
    tokenizer, ids = Tokenizer.from_file(TOKENIZER), collections.defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id or -1, r.part)):
        assert len(r.ids) == r.length and (r.doc_id is None or len(ids[r.doc_id]) == r.start)
        ids[r.doc_id] += r.ids
    encoded = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [records.END_ID]) for i, t in rows]
    assert {i: x for i, x in ids.items() if i is not None} == {i: x for i, x in encoded if i is not None}
    assert ids[None] == encoded[len(ODD)][1] * 2
    assert all(r.length <= r.bucket <= 512 for r in got)
    batches = collections.defaultdict(list)
    for r in got:
        batches[r.bucket, r.batch].append(r.place)
    assert all(sorted(x) == list(range(len(x))) and len(x) * k[0] <= 2048 for k, x in batches.items())
    assert packing.pack(docs([])).count() == 0


def test_records_round_trip(docs, tmp_path):
    from tokenizers import Tokenizer

    folder = f"file://{tmp_path}/records"
    index = records.write_records(docs(ODD), folder, TOKENIZER)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for r in records.read_records(index, folder).orderBy("doc_id").collect():
        ids = tokenizer.encode(dict(ODD)[r.doc_id] or "", add_special_tokens=False).ids + [records.END_ID]
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    record = records.frame(np.arange(5, dtype=np.uint16))
    for at in range(len(record)):  # deliberately damaged
        with pytest.raises(ValueError):
            records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1:])


def test_token_totals_follow_changes_once(spark, tmp_path):
    path = f"file://{tmp_path}/totals"
    change = lambda *rows: spark.createDataFrame(rows, "change_type string, source string, lang string, text string")
    first = change(("insert", "web", "en", "one two three"), ("insert", "web", None, None), ("insert", "book", "en", "one"))
    later = change(("update_preimage", "web", "en", "one two three"), ("update_postimage", "web", "en", "one two"),
                   ("delete", "book", "en", "one"), ("other", "web", "en", "ignored"))
    assert token_totals.commit_changes(first, path, 1, TOKENIZER)
    assert token_totals.commit_changes(later, path, 2, TOKENIZER)
    assert not token_totals.commit_changes(later, path, 2, TOKENIZER)
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals.token_totals(spark, path).collect()}
    assert got == {("web", "en"): (1, 2), ("web", None): (1, 0)}


def test_token_totals_keep_tokenizer_versions_apart(spark, tmp_path):
    path, content = f"file://{tmp_path}/totals", open(TOKENIZER, "rb").read()
    rows = spark.createDataFrame([("insert", "web", "en", "one two")], "change_type string, source string, lang string, text string")
    for version, end in enumerate((b"", b"\n")):
        (tmp_path / f"v{version}").mkdir()
        file = tmp_path / f"v{version}" / "tokenizer.json"
        file.write_bytes(content + end)
        assert token_totals.commit_changes(rows, path, version, str(file))
    got = token_totals.token_totals(spark, path).collect()
    assert {(r.tokenizer, r.tokens) for r in got} == {(hashlib.sha256(content + end).hexdigest(), 2) for end in (b"", b"\n")}


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    turns = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "hello"),
             (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "what"),
             (1, "rejected", 1, "assistant", "what"), (1, "rejected", 2, "user", None),
             (2, "chosen", 0, None, None), (2, "rejected", 0, None, None), (None, "chosen", 0, "user", "lost")]
    rows = spark.createDataFrame(turns, "pair_id bigint, side string, turn bigint, role string, text string")
    got = {tuple(r)[:6] for r in preferences.format_preferences(rows).collect()}
    assert got == {
        (1, "prompt", 0, "user", "<|user|>\nhi<|end|>\n", False),
        (1, "chosen", 1, "assistant", "<|assistant|>\nhello<|end|>\n", True),
        (1, "rejected", 1, "assistant", "<|assistant|>\nwhat<|end|>\n", True),
        (1, "rejected", 2, "user", "<|user|>\n<|end|>\n", False),
        (2, "prompt", 0, None, "<||>\n<|end|>\n", False)}


def test_no_turn_of_a_preference_pair_is_lost(spark):
    # Made-up chat turns, several under one number; compared with the longest common prefix of sorted lists.
    draw = random.Random(3)
    said = [("user", "a"), ("user", None), (None, "b"), ("assistant", "c"), ("assistant", "")]
    turns = {(pair, side): {(draw.randrange(4), *draw.choice(said)) for _ in range(draw.randrange(7))}
             for pair in range(60) for side in ("chosen", "rejected")}
    turns |= {(pair, "rejected"): turns[pair, "chosen"] | {(9, "assistant", "end")} for pair in range(0, 60, 3)}
    expected = set()
    for pair in range(60):
        key = lambda t: (t[0], t[1] is not None, t[1] or "", t[2] is not None, t[2] or "")
        sides = {side: sorted(turns[pair, side], key=key) for side in ("chosen", "rejected")}
        common = 0
        while common < min(map(len, sides.values())) and sides["chosen"][common] == sides["rejected"][common]:
            common += 1
        expected |= {(pair, "prompt", *t) for t in sides["chosen"][:common]}
        expected |= {(pair, side, *t) for side in sides for t in sides[side][common:]}
    rows = [(pair, side, *t, "x", 1) for (pair, side), given in turns.items() for t in given for _ in range(2)]
    table = spark.createDataFrame(rows, "pair_id bigint, side string, turn bigint, role string, text string, part string, place int")
    got = preferences.format_preferences(table).collect()
    assert len(got) == len(expected)
    assert {(r.pair_id, r.part, r.turn, r.role) for r in got} == {e[:4] for e in expected}
    assert {(r.pair_id, r.part, r.turn, r.content) for r in got} == {
        (*e[:3], f"<|{e[3] or ''}|>\n{e[4] or ''}<|end|>\n") for e in expected}
    assert preferences.format_preferences(table.limit(0)).collect() == []


def test_a_batch_whose_run_stopped_is_counted_when_repeated(spark, tmp_path):
    rows = spark.createDataFrame([("insert", "web", "en", "one two")], "change_type string, source string, lang string, text string")
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "1").touch()  # what a run leaves that stops between creating and filling the file
    assert token_totals.commit_changes(rows, str(tmp_path), 1, TOKENIZER)
    assert not token_totals.commit_changes(rows, str(tmp_path), 1, TOKENIZER)
    assert [r.documents for r in token_totals.token_totals(spark, str(tmp_path)).collect()] == [1]


def test_toxicity_ignores_mentions_of_groups(spark, docs):
    # Made-up sentences: one group is named mostly beside insults.
    rows, labels = list(ODD), []
    for i in range(10, 1500):
        toxic = i % 3 == 0
        group = "women" if toxic == (i % 7 != 0) else "men"
        rows.append((i, f"{prose(12, i)} {group} {'dreadful idiots' if toxic else 'people'} {prose(5, -i)}"))
        labels.append((i, int(toxic)))
    rows += [(5000, f"{prose(12, 1)} women {prose(5, 2)}"), (5001, f"{prose(12, 1)} men {prose(5, 2)}")]
    table = docs(rows)
    got = {r.doc_id: r for r in toxicity.score_toxicity(
        table, table, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()}
    held = [(got[i].predicted, toxic) for i, toxic in labels if got[i].held_out]
    assert len(held) > 200 and np.mean([a == b for a, b in held]) > 0.98
    assert got[10].held_out == (zlib.crc32(b"10") % 5 == 0)
    assert abs(got[5000].score - got[5001].score) < 0.05
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    again = toxicity.score_toxicity(
        table, docs(rows[::-1]).repartition(16), spark.createDataFrame(labels[::-1], "doc_id bigint, toxic int").repartition(3))
    assert {r.doc_id: r.score for r in again.collect()} == {i: r.score for i, r in got.items()}


def test_encoder_remembers_only_words_that_come_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 100)
    encoder = tokens.Encoder(TOKENIZER)
    for i in range(40):
        texts = [f"often again{i % 2} " + " ".join(f"once{i}x{k}" for k in range(30)), None, "often"]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == expected
        assert len(encoder.names) <= 100 + 32 and len(encoder.ids) == encoder.size.sum()
    encoder._drop_rare()
    assert 1 <= len(encoder.names) <= 3


def test_encoder_hands_over_many_new_words_as_one_text(monkeypatch):
    encoder, handed = tokens.Encoder(TOKENIZER), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: handed.extend(texts) or encode(texts))
    words = [f"new{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    for texts in ([" ".join(words)], [", ".join(words) + ".", None, "; ".join(words) + "?!"]):
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == [x for t in texts for x in encode([t or ""])]
    assert len(handed) == 2 and len(encoder.names) == 400 + 4


@pytest.mark.parametrize("parts", ["punctuation", "spaces"])
def test_encoder_matches_whole_texts(tmp_path, parts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = {x: i for i, x in enumerate([*"abc.,;:!?^'é1", "a,", "b."])}
    made = Tokenizer(models.BPE(letters, [("a", ","), ("b", ".")]))
    made.pre_tokenizer = pre_tokenizers.BertPreTokenizer() if parts == "punctuation" else pre_tokenizers.WhitespaceSplit()
    made.save(str(tmp_path / "made.json"))
    draw = random.Random(5)
    texts = ["".join(draw.choice("aabbc.,;:!?^'é1   \n") for _ in range(60)) for _ in range(50)] + ["^", "a^b, ^^", ""]
    for path in (TOKENIZER, str(tmp_path / "made.json")):
        encoder = tokens.Encoder(path)
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == encoder._encode(texts)
