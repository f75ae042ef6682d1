"""SimHash groups, vector links, components and repeated passages against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from retentio.llm import line_chunks, simhash, vectors
from retentio.llm.components import connected_components


def _groups(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    chance = random.Random(5)
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 200)] + [(300, 300)] + [(chance.randrange(400, 600), chance.randrange(400, 600)) for _ in range(90)]
    want = _groups({n for link in links for n in link}, links)
    want = {n: c for n, c in want.items() if any(a != b and n in (a, b) for a, b in links)}
    got = connected_components(spark.createDataFrame([*links, (7, None)], "a bigint, b bigint")).collect()
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def _brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shard_size", [256, 4])
def test_simhash_groups_equal_all_pairs(spark, monkeypatch, shard_size):
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard_size)
    chance = random.Random(2)
    word = lambda: "".join(chance.choice("abcdeÉ") for _ in range(4))
    texts = [None, "", " \n ", "One", "one", "a b", "a b c d"]
    for _ in range(12):
        base = [word() for _ in range(300)]
        texts += [" ".join(base)] * 2
        for _ in range(12):
            base[chance.randrange(300)] = word()
            texts.append("\n".join(base))
    texts.append("long " * 50_000)
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    prints = {3 * i: _brute_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = _groups(prints, links)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(texts) - 20
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1000, 8])
def test_vector_links_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    chance = np.random.default_rng(4)
    rows = []
    for centre in chance.normal(size=(20, 64)):
        for spread in chance.uniform(0, 0.45, 12):
            rows.append((centre + spread * chance.normal(size=64)).astype(np.float32).tolist())
    rows += [rows[0]] * 30 + [None, [], [0.0] * 64, [float("nan")] * 64, [None, 1.0], [1.0, 0.0], [2.0, 0.0]]
    labels = [None if i == 5 else i // 12 % 2 for i in range(len(rows))]
    table = spark.createDataFrame([(i, v, l, 0) for i, (v, l) in enumerate(zip(rows, labels))], "vec_id bigint, embedding array<float>, label int, n_links int")
    good = {i: np.array(v, dtype=float) for i, v in enumerate(rows) if v and None not in v and labels[i] is not None and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    links = [(a, b) for a, b in combinations(good, 2) if labels[a] == labels[b] and len(good[a]) == len(good[b]) and cosine(good[a], good[b]) >= 0.93]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert set(got) == set(range(len(rows)))
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert all(got[i].n_links <= degree[i] for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.97 * degree.sum() and degree.sum() > 500
    want = _groups(got, links)
    assert np.mean([got[i].component_id == want[i] for i in got]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_repeated_passages_go_but_for_their_first_place(spark):
    chance = random.Random(8)
    line = lambda n: " ".join("".join(chance.choice("abcdefg") for _ in range(5)) for _ in range(n))
    passage = [line(20), line(3), line(2), line(40)]
    single = line(60)
    common = "All rights reserved."
    own = [[line(12), line(9), line(30)] for _ in range(8)]
    texts = {
        1: [own[0][0], *passage, own[0][1]], 2: [*passage, *own[1]], 3: [own[2][0], common, own[2][1]], 4: [own[3][0], common],
        5: [own[4][0], single, own[4][1]], 6: [single, own[5][0]], 7: [own[6][0], *passage, single], 8: ["", "", own[7][0], ""], 9: own[7][:1], 10: [""],
    }
    rows = [(i, "\n".join(t), "x") for i, t in texts.items()] + [(11, None, "x"), (None, own[0][0], "x"), (12, "\n".join(texts[1]), "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_removed string")
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_lines(docs).collect()}
    want = {i: "\n".join(t) for i, t in texts.items()} | {11: None, None: own[0][0], 2: "\n".join(own[1]), 6: own[5][0], 7: own[6][0]}
    assert {i: got[i] for i in want} == want
    # The copy of document 1 keeps only what stands apart from the repeated passage, here nothing.
    assert got[12] == ""
    assert line_chunks.remove_repeated_lines(docs.limit(0)).count() == 0


def _rest(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.text for r in line_chunks.remove_repeated_lines(docs).orderBy("doc_id").collect()]


def _line(chance, n):
    return " ".join("".join(chance.choice("abcdefg") for _ in range(6)) for _ in range(n))


def test_blank_lines_do_not_end_a_repeated_passage(spark):
    chance = random.Random(9)
    paragraphs, own = [_line(chance, 40) for _ in range(3)], [_line(chance, 20) for _ in range(4)]
    first = "\n\n".join([own[0], *paragraphs, own[1]])
    second = "\n\n".join([own[2], "\n \r\n".join(paragraphs), own[3]])
    assert _rest(spark, [first, second]) == [first, f"{own[2]}\n\n\n{own[3]}"]


def test_repeated_passages_of_short_lines_go_whole(spark):
    chance = random.Random(10)
    lines = lambda sizes: "\n".join(_line(chance, n) for n in sizes)
    first, second = [], []
    for sizes in [[6] * 10] * 8 + [[7, 1] * 7, [1] * 56, [7, *[1] * 48], [3, 9, 2] * 4]:
        passage, around = lines(sizes), [lines([chance.randrange(1, 8) for _ in range(6)]) for _ in range(4)]
        first.append("\n".join([around[0], passage, around[1]]))
        second.append(("\n".join([around[2], passage, around[3]]), "\n".join(around[2:])))
    assert _rest(spark, first + [text for text, _ in second]) == first + [rest for _, rest in second]


def test_repeated_passages_without_blanks_between_words_go(spark):
    chance = random.Random(11)
    line = lambda low, high, n: "".join(chr(chance.randrange(low, high)) for _ in range(n)) + "。"
    for low, high, short, long in [(0x4E00, 0x9F00, 20, 40), (0x0E01, 0x0E2F, 50, 90)]:
        brief, passage, a, b, c = ("\n".join(line(low, high, n) for _ in range(3)) for n in (short, long, 30, 30, 30))
        first = f"{brief}\n{a}\n{passage}"
        assert _rest(spark, [first, f"{b}\n{passage}", f"{brief}\n{c}"]) == [first, b, f"{brief}\n{c}"]
