"""Rearranged texts, periodic runs and token files against plain restatements, on rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from ordermill.llm import fill_in_middle, periodic_runs, token_files

SCHEMA = "doc_id long, text string, n long, output string"


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, multibyte, periodic and long texts, with equal ones and texts that hold a mark."""
    rng = random.Random(5)
    words = "the river über stone 石頭 lamp 🜁 and\tcold é\n window\n\n ok".split(" ")
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    return {1: prose(300), 2: None, 3: "", 4: " \n\n", 5: "één 🜁 line", 6: "a <S> b\n", 7: prose(9000), 8: "ends\n", 9: "ha " * 100,
            10: prose(40) + " one two three" * 20 + " one " + prose(30), 11: "ends\n", 12: "x" * 70_000, -5: "石\n頭"}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 5, "a clashing name") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("unit,pattern", [("line", r"[^\n]*\n|[^\n]+"), ("char", r"(?s).")])
def test_rearranged_texts_equal_plain_slices(documents, nothing, texts, unit, pattern):
    got = {r.doc_id: r for r in fill_in_middle.fill_in_middle(documents, unit, rate=80).collect()}
    assert got.keys() == texts.keys()
    forms = set()
    for i, text in texts.items():
        text = text or ""
        units = re.findall(pattern, text)
        h = [int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[k: k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        if not text or "<S>" in text or h[2] % 100 >= 80:
            want = (len(units), "plain", None, None, text)
        elif h[3] % 100 < 50:
            want = (len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = (len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert tuple(got[i])[1:] == want
        forms.add(want[1])
    assert forms == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(nothing).count() == 0


def test_rearranged_texts_are_restored_exactly(documents, texts):
    for r in fill_in_middle.measure_rearranged(documents).collect():
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def lyndon(words: list[int]) -> list[int]:
    """By definition: the distance to the next smaller suffix."""
    return [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) - i for i in range(len(words))]


def plain_runs(words: list, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period, but for those with a smaller period."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[p:])] + [False]
        for start in (i for i, x in enumerate(same) if x and (i == 0 or not same[i - 1])):
            length = same.index(False, start) + p - start
            part = words[start: start + length]
            smaller = any(part[q:] == part[:-q] for q in range(1, p))
            if length >= max(least_words, least_periods * p) and not smaller:
                found.append((start, length, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(8)
    for _ in range(600):
        kinds, n = rng.randrange(1, 5), rng.randrange(40)
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.5:
            words = (words[: rng.randrange(1, n + 1)] * 20)[: n + 20]
            words[rng.randrange(len(words))] = rng.randrange(kinds)
        coded = np.array(words, np.int64)
        assert periodic_runs.lyndon_lengths(coded).tolist() == lyndon(words)
        for least in ((24, 3), (3, 3), (10, 4)):
            assert periodic_runs.find_runs(coded, *least) == plain_runs(words, *least)


def test_collapsed_texts_keep_one_period(documents, nothing, texts):
    got = {r.doc_id: r for r in periodic_runs.measure_runs(documents).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 24, 3) if len(words) < 2000 else []
        gone = {w for start, length, p in runs for w in range(start + p, start + length)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert tuple(got[i]) == (i, len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2],
                                 hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
    assert (got[9].period, got[9].exponent_milli, got[10].period) == (1, 100_000, 3)
    assert periodic_runs.measure_runs(nothing).count() == 0


def test_ids_survive_coding_at_any_length():
    rng = np.random.default_rng(3)
    for n in (0, 1, 63, 200, 9_000, 700_000):
        ids = np.minimum(rng.zipf(1.3, n), 40_000).astype("<u4")
        coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids, minlength=3)))
        data = coder.encode(ids)
        assert np.array_equal(coder.decode(data), ids)
        for first, last in np.sort(rng.integers(0, n + 1, (8, 2))):
            assert np.array_equal(coder.decode(data, first, last), ids[first:last])


def test_sealed_blocks_hide_marks_and_show_damage():
    data = b"before" + token_files.MARK.encode() + b"after"
    sealed = token_files.seal(data, b"")
    assert token_files.MARK.encode() not in sealed
    assert token_files.unseal(sealed) == [data, b""]
    with pytest.raises(ValueError):  # deliberately damaged
        token_files.unseal(sealed[:-1] + bytes([sealed[-1] ^ 1]))


def test_token_files_give_back_all_ids(spark, documents, nothing, texts, tmp_path, monkeypatch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1000)
    got = {r.doc_id: r for r in token_files.store_tokens(documents, str(tmp_path / "a")).collect()}
    at, spans = 0, {}
    for i, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert tuple(got[i]) == (i, at, len(ids) // 4, zlib.crc32(ids))
        spans[i] = at, at + len(ids) // 4
        at += len(ids) // 4
    part = token_files.read_tokens(spark, str(tmp_path / "a"), 200, 1500).collect()
    assert {r.doc_id for r in part} == {i for i, (start, end) in spans.items() if end > 200 and start < 1500}
    assert all(zlib.crc32(r.ids) == got[r.doc_id].ids_crc32 for r in part)
    assert token_files.store_tokens(nothing, str(tmp_path / "b")).count() == 0


def test_rows_without_or_with_equal_ids_are_all_written(spark, tmp_path):
    rows = [(None, "a"), (None, None), (4, "b"), (4, "b"), (4, "c")]
    got = token_files.store_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "a")).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 0, 4, 4, 4]
    ends = sorted((r.start, r.start + r.n_tokens) for r in got)
    assert [start for start, _ in ends] == [0, *(end for _, end in ends[:-1])]


def test_encoding_by_words_equals_encoding_whole_texts():
    from tokenizers import Tokenizer
    from ordermill.llm.packing import WordEncoder
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = WordEncoder(tokenizer.to_str())
    rng = random.Random(2)
    for _ in range(4000):
        text = "".join(rng.choice(["a", "B", "ll", "'", "'s", "!", "**", ",", "<", "|", "7", "É", "é", "ß", "İ", "石", " ", "\n", "\t", " ", "_", "\x1c"])
                       for _ in range(rng.randrange(12)))
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)
