"""Each operator against a plain restatement of its rule, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ordermill.llm import (
    decontamination, language_model, near_duplicates, packing, quality, repeats, sharding, spot_signatures, tool_calls, warc)

SCHEMA = "doc_id long, text string, lang string, n_chars long, next string"


def sentences(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of river stone lamp and cold window ü é table seven 12 garden in".split()) + rng.choice(["", "", ",", "."])
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, wordless, equal, nearly equal and long texts."""
    base = sentences(1, 300)
    near = base.replace("lamp", "lantern", 1)
    return {1: base, 2: near, 3: base, 4: None, 5: "", 6: "!?", 7: sentences(2, 200) + " " + base[:400], 8: "Short text.",
            9: sentences(3, 9000), 10: "a" * 300, 11: sentences(2, 40)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, None, "a clashing name") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_move_rows_only_into_the_new_one(documents, nothing):
    rows = sharding.shard_documents(documents, 4).collect()
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(nothing).count() == 0


def test_weighted_shards_get_their_share(spark):
    from pyspark.sql import functions as F
    shard = sharding.rendezvous_shard(F.col("id"), [1.0, 3.0])
    assert abs(spark.range(20000).where(shard == 1).count() / 20000 - 0.75) < 0.02


def test_archives_give_back_what_went_in(spark, tmp_path, texts):
    pages = spark.createDataFrame([(i, "http://a/ b", t) for i, t in texts.items()], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(pages, str(tmp_path / "a")).collect()}
    assert got.keys() == texts.keys()
    assert (got[1].record_type, got[1].refers_to, got[3].record_type) == ("revisit", 3, "response")
    assert (got[4].refers_to, got[9].payload_bytes) == (5, len(texts[9].encode()))
    payloads = {r.record_id: r.payload for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert bytes(payloads[9]) == texts[9].encode()


def test_members_survive_chance_magic_bytes():
    # stored without compression, so that the magic bytes stand inside the member
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    member = packer.compress(b"WARC/1.1 " + warc.MAGIC + b" rest") + packer.flush()
    pieces = [warc.MAGIC + p for p in member.split(warc.MAGIC)[1:]]
    members = warc._Members()
    assert len(pieces) == 2
    assert [members.add(p) for p in pieces] == [None, b"WARC/1.1 " + warc.MAGIC + b" rest"]


@pytest.mark.parametrize("least", [0.8])
def test_aligned_similarity_equals_the_dynamic_programme(least):
    rng = random.Random(4)
    for _ in range(200):
        a = [rng.randrange(30) for _ in range(rng.randrange(1, 50))]
        b = [x for x in a if rng.random() < 0.93] + [rng.randrange(30)] * rng.randrange(3)
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
            row = new
        exact = row[-1] / (len(a) + len(b) - row[-1])
        got = near_duplicates.similarity(np.array(a, np.uint32), np.array(b, np.uint32), least)
        assert got == pytest.approx(exact if exact >= least else 0)


def test_near_duplicates_share_a_group(documents, nothing):
    found = near_duplicates.near_duplicate_groups(documents)
    assert found.columns == ["doc_id", "group_id"]
    groups = {r.doc_id: r.group_id for r in found.collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, **{i: i for i in (6, 7, 8, 9, 10, 11)}}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_short_near_duplicates_are_never_missed(spark):
    # made-up texts of 8 words, each also with one more word at its end or start, or with two
    rows = []
    for i in range(0, 1200, 4):
        words = [f"w{i}x{n}" for n in range(8)]
        rows += [(i + n, " ".join(t)) for n, t in enumerate([words, [*words, "even"], ["more", *words], [*words, "even", "more"]])]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # two more words leave 4 of 6 shingles in common with the first text, but 5 of 6 with the second
    assert {r.doc_id: r.group_id for r in groups} == {i: i // 4 * 4 for i, _ in rows}


def test_near_duplicates_are_found_within_a_crowd(spark):
    # made-up texts that share three quarters of their words; those of each pair share some more
    common, rows = [f"common{n}" for n in range(80)], []
    for i in range(0, 600, 2):
        own = [f"w{i}x{n}" for n in range(25)]
        rows += [(i, " ".join(common + own)), (i + 1, " ".join(common + own[:16] + [f"w{i}y{n}" for n in range(9)]))]
    a, b, other = (near_duplicates.shingles(rows[i][1].encode()) for i in (0, 1, 2))
    assert near_duplicates.similarity(a, b, 0.8) and not near_duplicates.similarity(a, other, 0.8)
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i // 2 * 2 for i, _ in rows}


def test_crowds_are_compared_across_blocks(spark, monkeypatch):
    # made-up texts that share most of their words; the second of every three is a near copy of the first
    monkeypatch.setattr(near_duplicates, "BLOCK", 30_000)  # about 27 texts
    common, rows = [f"common{n}" for n in range(80)], []
    for i in range(0, 120, 3):
        own = [f"w{i}x{n}" for n in range(25)]
        rows += [(i, " ".join(common + own)), (i + 1, " ".join(common + own[:16] + [f"w{i}y{n}" for n in range(9)])),
                 (i + 2, " ".join(common + [f"w{i}z{n}" for n in range(25)]))]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i - (i % 3 == 1) for i, _ in rows}


def test_near_duplicates_take_few_jobs(spark, documents):
    # each job leaves plans, threads and task records in the driver's memory for a while
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "near copies")
    try:
        near_duplicates.near_duplicate_groups(documents).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("near copies"))
    assert 0 < jobs <= 70, jobs


def test_rows_are_rejected_by_id_and_text(spark, texts):
    # made-up rows that repeat, share or lack an id
    base, other, item = texts[1], texts[11], texts[9][:900]
    rows = [(1, base), (1, base), (1, other), (2, texts[2]), (None, base), (None, "Short text."), (3, item), (3, "A clean text."), (None, item)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(documents)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, base), (1, other), (None, "Short text."), (3, item), (3, "A clean text.")])
    hits = decontamination.benchmark_hits(documents, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert Counter(map(tuple, corpus_pipeline.without(documents, hits).collect())) == Counter(r for r in rows if r[1] != item)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = quality.score_rows(documents, labels).where("text_hash = xxhash64('A clean text.')")
    assert Counter(map(tuple, corpus_pipeline.without(documents, scores).collect())) == Counter(r for r in rows if r[1] != "A clean text.")


def test_drifting_versions_stay_one_group(spark):
    # made-up versions of two texts, each version with one more word changed than the one before
    rows, edges = [], {}
    for text in range(2):
        words = sentences(20 + text, 120).split()
        for version in range(60):
            rows.append((1000 * text + version, " ".join(words), None, None, None))
            words[(version * 37) % 120] = f"changed{text}x{version}"
    shingled = {r[0]: near_duplicates.shingles(r[1].encode()) for r in rows}
    for a, b in zip(rows, rows[1:]):
        edges[a[0]] = near_duplicates.similarity(shingled[a[0]], shingled[b[0]], 0.8) > 0
    assert [i for i, near in edges.items() if not near] == [59]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id // 1000, r.group_id) for r in groups} == {(0, 0), (1, 1000)}


def test_repeats_equal_brute_force(documents, nothing, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    first: dict[bytes, int] = {}
    for i, text in sorted(raw.items()):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    for row in repeats.measure_repeats(documents).collect():
        text = raw[row.doc_id]
        gone = set()
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < row.doc_id:
                gone |= set(range(at, at + 50))
        kept = bytes(b for at, b in enumerate(text) if at not in gone)
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(text), len(gone), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == sum(at - 1 not in gone for at in gone)
    assert repeats.measure_repeats(nothing).count() == 0
    assert repeats.remove_repeats(documents).columns == documents.columns


def test_contamination_equals_brute_force(spark, documents, nothing, texts):
    items = spark.createDataFrame([(7, " ".join(texts[9].split()[50:80])), (8, "SHORT text"), (9, None), (10, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(documents, items).collect()}
    assert {i for i, r in got.items() if r.contaminated} == {8, 9}
    assert (got[8].n_hit, got[8].n_words, got[4].n_words) == (2, 2, 0)
    assert got[9].items_sha256 == hashlib.sha256(b"7").hexdigest()
    assert decontamination.contamination(nothing, items).count() == 0
    assert not any(r.contaminated for r in decontamination.contamination(documents, items.where("false")).collect())


def test_documents_without_an_id_can_be_contaminated(spark, texts):
    item = " ".join(texts[9].split()[50:80])
    documents = spark.createDataFrame([(None, item), (None, "Short text."), (1, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = decontamination.contamination(documents, items).collect()
    assert sorted((r.doc_id or 0, r.n_hit == r.n_words, r.contaminated) for r in got) == [(0, False, False), (0, True, True), (1, True, True)]


def test_fingerprints_follow_the_edit(documents, nothing, texts):
    got = {r.doc_id: r for r in spot_signatures.compare_edits(documents).collect()}
    ordered = sorted(texts)
    for i, after in zip(ordered, ordered[1:] + ordered[:1]):
        text, other = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[1].fingerprint == got[3].fingerprint != got[2].fingerprint
    assert got[1].near_next > 0.8 and got[8].near_next < 0.2
    assert spot_signatures.compare_edits(nothing).count() == 0


def plain_chains(text: str | None) -> set[tuple]:
    """The signatures of a text as words: each anchored content word with the two content words after it."""
    words = [w for w in re.split(spot_signatures.BREAKS, (text or "").lower()) if w]
    common = set(spot_signatures.COMMON_WORDS)
    spots = [(w, i > 0 and words[i - 1] in common or not common & set(words[max(0, i - 6):max(0, i - 1)]))
             for i, w in enumerate(words) if w not in common] or [(w, True) for w in words]
    return {tuple(w for w, _ in spots[i:i + 3]) for i, (_, anchored) in enumerate(spots) if anchored}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_is_that_of_plain_chains(documents, texts):
    ordered = sorted(texts)
    got = {r.doc_id: r for r in spot_signatures.compare_edits(documents).collect()}
    for i, after in zip(ordered, ordered[1:] + ordered[:1]):
        text, other = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert got[i].near_next == pytest.approx(jaccard(plain_chains(text), plain_chains(other)))
        assert got[i].near_edited == pytest.approx(jaccard(plain_chains(text), plain_chains(edited)))
        assert len(got[i].fingerprint.split()) == len(plain_chains(text))


def test_next_text_is_found_across_blocks_and_gaps(spark):
    ids = [-5, 3, 999, 1000, 1001, 5000, 5000, 7_000_000, 9_000_000_000_000]
    rows = spark.createDataFrame([(i, f"text {n} at {i}") for n, i in enumerate(ids)], "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.edited_sha256 for r in spot_signatures.compare_edits(rows).collect()}
    for n, i in enumerate(ids):
        if i != 5000 and i != 1001:  # texts of equal id come in an order of their own
            text, other = f"text {n} at {i}", f"text {(n + 1) % len(ids)} at {ids[(n + 1) % len(ids)]}"
            assert got[i] == hashlib.sha256((text[: len(text) - len(text) // 2] + other[: len(text) // 2]).encode()).hexdigest(), i


def test_search_finds_all_similar_texts(spark, nothing):
    rng = random.Random(4)
    texts = [None, "", "!?", "the of", "Of the"]
    for seed in range(12):
        words = sentences(seed, rng.choice([8, 30, 200])).split()
        for _ in range(6):
            changed = [w if rng.random() > rng.choice([0.0, 0.01, 0.04]) else "changed" for w in words]
            texts.append(" ".join(changed[: len(words) - rng.randrange(1 + len(words) // 6)]))
    chains = [plain_chains(t) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for least in (0.5, 0.8):
        got = {(r.query_id, r.doc_id): r.likeness for r in spot_signatures.find_similar(rows.where("doc_id % 5 < 3"), rows, least).collect()}
        want = {(i, j): jaccard(a, b) for i, a in enumerate(chains) if i % 5 < 3 and a for j, b in enumerate(chains) if jaccard(a, b) >= least}
        assert got == pytest.approx(want) and len(got) > 60
    assert spot_signatures.find_similar(nothing, rows).count() == spot_signatures.find_similar(rows, nothing).count() == 0


def test_packing_keeps_every_token_once(documents, nothing, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(documents).collect()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(ids[at:at + r.length].tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    filled = Counter()
    for r in rows:
        filled[r.sequence_id] += r.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in filled.values())
    assert packing.pack_documents(nothing).count() == 0


def test_special_tokens_in_a_text_keep_their_ids():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # made up: a text that holds the vocabulary's own markers
    text = "<|startoftext|>one <|endoftext|> two<|endoftext|>."
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert ids.count(49406) == 1 and ids.count(49407) == 2
    assert packing.WordEncoder(tokenizer.to_str()).encode(text) == np.array(ids, "<u4").tobytes()


def test_language_model_counts_exactly(documents, nothing, texts):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in texts.items()}
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, ws in tokens.items() if i not in held_out for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_texts(documents).collect():
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held_out, len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
        assert r.score < 0
    assert language_model.score_texts(nothing).count() == 0


def test_quality_is_learned_from_labels(spark, nothing):
    # made-up texts: rows of bars are junk
    rows = [(i, sentences(i, 60) if i % 3 else " | ".join("x#" * 3 for _ in range(60))) for i in range(300)]
    documents = spark.createDataFrame([*rows, (300, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1, None)], "doc_id long, quality int")
    got = quality.score_documents(documents, labels).collect()
    right = [r.predicted == int(r.doc_id % 3 > 0) for r in got if r.held_out and r.doc_id < 300]
    assert len(got) == 301 and sum(right) / len(right) > 0.95 and all(0 <= r.score <= 1 for r in got)
    assert quality.score_documents(nothing, labels).count() == 0
    assert {r.score for r in quality.score_documents(documents, labels.where("false")).collect()} == {0.5}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up chat turns
    calls = spark.createDataFrame([
        (1, 0, "a", "add", '{"y": 2, "x": 1}'), (1, 2, "b", "add", '{"x": {"$ref": "a"}, "y": "no"}'), (1, 4, "c", "add", "{"),
        (1, 5, "d", "add", '{"x": {"$ref": "e"}, "y": 1}'), (1, 6, "e", "add", '{"x": {"$ref": "d"}, "y": 1}'), (1, 7, None, "add", "{}"),
        (2, 0, "a", "none", "{}")], "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, 1, "a", "3"), (1, 9, "z", "?")], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "integer", True)],
                                    "tool string, field string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_calls(calls, results, schemas).collect()}
    assert got[1, "a"].message == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert {k: r.step for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 0, (1, "d"): None, (1, "e"): None, (1, "z"): None, (2, "a"): 0,
                                               (1, None): None}
    assert [got[1, c].errors for c in "abc"] == [[], ["mistyped y"], ["no JSON object"]]
    assert (got[1, "z"].status, got[1, "b"].status, got[2, "a"].errors) == ("no call", "no result", ["unknown tool"])


def test_unlinkable_and_repeated_tool_calls_keep_their_rows(spark):
    # made-up chat turns
    calls = spark.createDataFrame([
        (1, 0, "a", "add", "{}"), (1, 2, "a", "add", '{"x": 1}'), (1, 2, "a", "add", '{"x": 1}'), (1, 3, None, "add", '{"x": 2}'),
        (None, 4, "a", "add", "{"), (2, 0, "b", "add", "{}")], "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, 1, "a", "first"), (1, 3, "a", "second"), (1, 5, None, "lost"), (3, 0, "c", "x"), (3, 1, "c", "y")],
                                    "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True)], "tool string, field string, type string, required boolean")
    got = Counter((r.conv_id, r.turn, r.call_id, r.step, r.status, *r.errors, r.message)
                  for r in tool_calls.link_calls(calls, results, schemas).collect())
    assert got == Counter({
        (1, 0, "a", 0, "linked", "missing x", '{"arguments":{},"id":"a","name":"add","result":"first"}'): 1,
        (1, 2, "a", None, "repeated", '{"arguments":{"x":1},"id":"a","name":"add"}'): 2,
        (1, 3, "a", None, "repeated", '{"id":"a","result":"second"}'): 1,
        (1, 3, None, None, "no identifier", '{"arguments":{"x":2},"name":"add"}'): 1,
        (1, 5, None, None, "no identifier", '{"result":"lost"}'): 1,
        (None, 4, "a", None, "no identifier", "no JSON object", '{"id":"a","name":"add"}'): 1,
        (2, 0, "b", 0, "no result", "missing x", '{"arguments":{},"id":"b","name":"add"}'): 1,
        (3, 0, "c", None, "no call", '{"id":"c","result":"x"}'): 1,
        (3, 1, "c", None, "repeated", '{"id":"c","result":"y"}'): 1})


def test_call_steps_equal_longest_ways(spark):
    # made-up calls: long chains, branching needs, cycles, and needs of unknown calls
    rng = random.Random(12)
    needs = {(1, f"c{i}"): [f"c{i - 1}"] * (i > 0) for i in range(200)}
    needs |= {(2, f"c{i}"): [f"c{j}" for j in {i - 1, i - 2, i // 2} if 0 <= j < i] for i in range(12)}
    needs |= {(3, f"c{i}"): [f"c{rng.randrange(44)}" for _ in range(rng.randrange(3))] for i in range(40)}
    steps: dict[tuple, int] = {}
    while True:
        ready = {k: max([steps[k[0], c] + 1 for c in cs], default=0) for k, cs in needs.items()
                 if k not in steps and all((k[0], c) in steps for c in cs)}
        if not ready:
            break
        steps |= ready
    rows = [(conv, call, str([{"$ref": c} for c in cs]).replace("'", '"')) for (conv, call), cs in needs.items()]
    got = tool_calls.call_steps(spark.createDataFrame(rows, "conv_id long, call_id string, arguments string")).collect()
    assert {(r.conv_id, r.call_id): r.step for r in got} == steps
    assert len(steps) < len(needs) and max(steps.values()) == 199
