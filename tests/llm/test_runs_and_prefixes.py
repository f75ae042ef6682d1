"""Periodic runs, the prefix trie and window packing against brute force and exact round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from retentio.llm import periodic_runs, prefix_trie, window_packing

DICE = random.Random(11)


def _runs(words):
    """All runs, by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def _repetitive_text():
    words = [str(DICE.randrange(DICE.choice([1, 2, 3, 60]))) for _ in range(DICE.choice([1, 5, 6, 7, 40, 300]))]
    begin = DICE.randrange(len(words))
    period = DICE.randint(1, 1 + (len(words) - begin) // 3)
    words = [w if i < begin else words[begin + (i - begin) % period] for i, w in enumerate(words)]
    return " ".join(words + words[:70] * DICE.choice([0, 4]))


def test_runs_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BYTES_PER_STEP", 2000)
    texts = [_repetitive_text() for _ in range(400)] + [None, "", " \n\t", "  a\x0b b  ", "é\x1cé " * 9, "na " * 50_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "b b b b b b", "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.find_periodic_runs(docs).collect())
    want = Counter()
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else _runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert got == want
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 5000])
def test_every_digest_gets_a_slot_of_its_own(size):
    high, low = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, (2, size))
    table = prefix_trie.NodeTable(high, low)
    assert sorted(table.slots(high, low)) == list(range(size))
    assert (table.slots(high, low + 1) == -1).all()


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", 60)
    # Made-up turns of few kinds, so that many conversations begin alike; a null counts as an empty text.
    said = {c: [(DICE.choice(["user", None]), DICE.choice(["a", "bé", None])) for _ in range(DICE.randrange(1, 7))] for c in range(150)}
    rows = [(c, t or None, *turn, 0) for c, turns in said.items() for t, turn in enumerate(turns)] + [(None, 1, "user", "no id", 0)]
    DICE.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int")
    silent = spark.createDataFrame([(3,), (900,), (901,), (None,)], "conv_id bigint")
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns_said in (said | {900: [], 901: []}).items():
        path = tuple((role or "", text or "") for role, text in turns_said)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    below = lambda node: [n for n in members if n[: len(node)] == node]
    saved = lambda n: (len(members[n]) - 1) * len(n[-1][1]) if n else 0
    want = {
        (min(ids), len(n), min(members[n[:-1]]) if n else None, len(ids), len(children[n]), sum(not children[b] for b in below(n)), sum(map(saved, below(n))))
        for n, ids in members.items()
    }
    trie, ends = prefix_trie.prefix_trie(turns, silent)
    assert {tuple(r) for r in trie.collect()} == want and trie.count() == len(want)
    paths = {c: tuple((role or "", text or "") for role, text in t) for c, t in (said | {900: [], 901: []}).items()}
    assert {tuple(r) for r in ends.collect()} == {(c, min(members[p]), len(p)) for c, p in paths.items()}
    assert prefix_trie.prefix_trie(turns.limit(0))[0].count() == 0


@pytest.mark.parametrize("lengths", [[], [5], [700] * 50, list(range(1, 1024)), [1] * 3000 + [1023] * 100 + [1024] * 9])
def test_windows_are_full_and_every_token_has_one_place(lengths):
    plan = window_packing.WindowPlan.solve(Counter(lengths))
    number = [lengths[:i].count(n) for i, n in enumerate(lengths)]
    places = plan.places(np.array(lengths, dtype=np.int64), np.array(number, dtype=np.int64))
    assert places.groupby("row")["size"].sum().tolist() == lengths
    filled = 0
    for _, sequence in places.sort_values("offset").groupby("sequence_id"):
        size = sequence["size"].sum()
        assert sequence["offset"].tolist() == [0, *sequence["size"].cumsum()[:-1]]
        assert size <= 1024 and size & (size - 1) == 0
        filled += size
    assert filled == sum(lengths)


def test_repeats_reproduce_a_histogram_made_of_combinations():
    combinations = window_packing.window_combinations(np.array([100, 200, 300, 424, 512, 724, 924]), 1024)
    assert (combinations.sum(axis=1) == 1024).all() and {(724, 200, 100), (512, 512, 0), (424, 300, 300)} <= set(map(tuple, combinations.tolist()))
    histogram = np.bincount(combinations[combinations[:, 0] > 500].ravel(), minlength=1025) * 1000
    histogram[0] = 0
    used = np.bincount(combinations.ravel(), np.repeat(window_packing.fit_repeats(combinations, histogram), 3), minlength=1025)
    assert np.abs(used - histogram)[1:].max() < 50


def test_packed_windows_hold_the_ids_of_the_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up texts with runs of white space, which this tokenizer keeps, and a string of its control token.
    texts = ["", None, "a  b\n \n  c ", "x<|endoftext|> y", "İ½ 日本", "It's  12", "word " * 3000, " lead", "tail  "] + [f"some words {i} " * (i % 50) for i in range(200)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int")
    packed = window_packing.pack_windows(window_packing.window_pieces(docs, path, window=128), window=128).collect()
    tokenizer = Tokenizer.from_file(path)
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for _, t, _ in rows]
    by_id = {doc_id: i for (doc_id, _, _), i in zip(rows, ids)}
    for r in packed:
        assert r.doc_tokens == len(by_id[r.doc_id]) and r.ids_crc32 == zlib.crc32(by_id[r.doc_id][r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in packed) == sum(map(len, ids))
    sizes = Counter()
    for r in packed:
        sizes[r.sequence_id] += r.length
    assert all(n <= 128 and n & (n - 1) == 0 for n in sizes.values())
    assert window_packing.pack_windows(window_packing.window_pieces(docs.limit(0), path)).count() == 0
