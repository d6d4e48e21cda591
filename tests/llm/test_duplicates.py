"""Duplicate searches against brute force on small made-up rows."""

import random
import re
import tracemalloc
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shopseg.llm import simhash, vector_duplicates
from shopseg.llm.components import connected_components, without_needless_links
from shopseg.llm.repeated_spans import CUT_ONE_IN, without_repeats
from shopseg.llm.vector_duplicates import linked_vectors


def groups(nodes, links):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rnd = random.Random(8)
    links = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(50, 90)] + [(rnd.randrange(200, 400), rnd.randrange(200, 400)) for _ in range(120)]
    found = connected_components(spark.createDataFrame([*links, (5, 5), (None, 7)], "a long, b long"), "test").collect()
    expected = groups({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "test").count() == 0


def test_components_with_a_hub_and_a_dense_group(spark):
    rnd = random.Random(12)
    links = [(0, i) for i in range(1, 1500)] + [(3000, i) for i in range(2000, 2900)] + [(5000 + i, 5001 + i) for i in range(900)]
    links += [(a, b) for a in range(7000, 7050) for b in range(7000, 7050) if a != b]
    rnd.shuffle(links)
    table = spark.createDataFrame(links, "a long, b long")
    thin = without_needless_links(table.repartition(3))
    assert thin.filter("a >= 7000").count() <= 3 * 49
    expected = {n: c for n, c in groups({n for link in links for n in link}, links).items() if n != c}
    for found in (table, thin):
        assert {r.node: r.component for r in connected_components(found, "test").collect()} == expected


def test_fingerprints_equal_a_plain_loop(spark):
    from xxhash import xxh64_intdigest

    rnd = random.Random(21)
    texts = [None, "", " ", "One", "one two", "É one\x0btwo\u00a0x THREE", "a b c " * 20_000] + [
        " ".join(rnd.choice(["Ab", "c", "ñ", "日本"]) for _ in range(rnd.randint(1, 40))) for _ in range(60)]

    def plain(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
        runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: r[1] & (2**64 - 1) for r in docs.select("doc_id", simhash.simhash(F.col("text"))).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_close_fingerprints(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**63, 2**63 - 1, 60, dtype=np.int64)
    prints = {int(b) for b in base}
    for b in base.tolist():
        for _ in range(6):
            flips = sum(1 << int(k) for k in rng.choice(64, rng.integers(1, 6), replace=False))
            prints.add(int(np.uint64((b ^ flips) & (2**64 - 1)).astype(np.int64)))
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for distance in (0, 1, 3, 5):
        pairs = {tuple(r) for r in simhash.close_pairs(table, distance).collect()}
        assert pairs == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}


def test_near_duplicate_groups(spark):
    rnd = random.Random(1)
    text = " ".join(f"w{rnd.randrange(10**6)}" for _ in range(400))
    rows = [(3, text), (9, text.upper()), (5, text + " more"), (7, None), (8, ""), (2, " \n"), (6, "one two"), (None, "lone words"), (6, "one two")]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit(1)))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (2, 2), (3, 3), (5, 3), (6, 6), (6, 6), (7, 2), (8, 2), (9, 3)]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_passages(spark):
    rnd = random.Random(6)
    sentence = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n)) + ". "
    shared = "".join(sentence(9) for _ in range(8))
    own = ["".join(sentence(9) for _ in range(6)) for _ in range(4)]
    short = "Short line here.\n"
    rows = [(1, own[0] + shared), (2, own[1] + shared + own[2]), (3, short + own[3]), (4, short), (5, None), (6, ""), (None, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed_sentences", F.lit("x"))
    found = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert [found[i].text for i, _ in rows] == [own[0] + shared, own[1] + own[2], short + own[3], short, None, "", shared]
    assert found[2].removed_sentences >= 8 and found[1].removed_sentences == 0
    assert without_repeats(docs.limit(0)).count() == 0


def test_texts_of_one_document_id_keep_their_own_passages(spark):
    rnd = random.Random(9)
    passage = lambda: "".join(" ".join(f"w{rnd.randrange(10**6)}" for _ in range(9)) + ". " for _ in range(8))
    first, shared, tail, unrelated = passage(), passage(), passage(), passage() + passage()
    rows = [(1, shared), (2, shared + tail), (2, unrelated), (3, first + first), (3, first), (2, unrelated)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_hash", F.lit("a")).withColumn("sentences", F.lit(0))
    found = without_repeats(docs)
    assert found.columns == ["doc_id", "text", "text_hash", "sentences", "removed_sentences"]
    assert sorted((r.doc_id, r.text) for r in found.collect()) == sorted(
        [(1, shared), (2, tail), (2, unrelated), (3, first), (3, first), (2, unrelated)])


def test_repeated_passages_without_spaces_or_of_few_words(spark):
    rnd = random.Random(7)
    signs = lambda n: "".join(chr(rnd.randrange(0x4E00, 0x5200)) for _ in range(n))
    # Made-up Chinese text, and junk of words that are never chosen for a cut by themselves.
    chinese, long_one = "".join(signs(14) + "。" for _ in range(8)), signs(160)
    dull = [w for w in (f"w{i}" for i in range(60)) if crc32(w.encode()) % CUT_ONE_IN][:5]
    junk = lambda n: "".join(rnd.choice(dull) + " " for _ in range(n))
    shared = junk(100)
    rows = [(1, signs(30) + "。" + chinese), (2, signs(40) + "。" + chinese + signs(20)), (3, signs(50) + long_one), (4, signs(33) + long_one + signs(9)),
            (5, junk(70) + shared + junk(40)), (6, junk(45) + shared + junk(60))]
    found = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in (1, 3, 5)] == [rows[i][1] for i in (0, 2, 4)]
    assert found[2] == rows[1][1].replace(chinese, "")
    assert len(found[4]) < 42 + 80 and len(found[6].split()) < 105 + 50


def test_linked_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    near = np.concatenate([c + 0.12 * rng.normal(size=(rng.integers(1, 30), 16)) for c in centres])
    vectors = [v.tolist() for v in near] + [near[0].tolist()] * 40
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(
        list(enumerate(vectors + odd)), "vec_id long, embedding array<double>").withColumn("kept", F.lit(0))).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist()
    expected, degree = groups(range(len(vectors)), links), np.bincount(np.ravel(links), minlength=len(vectors))
    assert all(found[i].component_id == c and found[i].n_links == degree[i] and found[i].kept == (i == c) for i, c in expected.items())
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(vectors) + len(odd)))
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_linked_vectors_with_a_third_in_one_group(spark):
    rng = np.random.default_rng(4)
    dense = rng.normal(size=16) + 0.11 * rng.normal(size=(1000, 16))
    small = np.repeat(rng.normal(size=(700, 16)), 3, axis=0) + 0.05 * rng.normal(size=(2100, 16))
    vectors = np.concatenate([dense, small, dense[:5], dense[:5]])
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = np.argwhere(np.triu(near, 1)).tolist()
    expected, degree = groups(range(len(vectors)), links), near.sum(axis=1) - 1
    counted = np.array([found[i].n_links for i in range(len(vectors))])
    own = np.arange(len(vectors)) % 3100 >= 1000
    # Recall for each vector, so that the links of the large group can't hide those of the small ones.
    recall = counted[own & (degree > 0)] / degree[own & (degree > 0)]
    assert (counted <= degree).all() and recall.mean() >= 0.99 and (counted[~own] == degree[~own]).mean() > 0.9
    assert np.mean([found[i].component_id == c for i, c in expected.items()]) >= 0.99


def test_links_of_many_near_vectors_take_little_memory():
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(20, 16)), 150, axis=0) + 0.02 * rng.normal(size=(3000, 16))
    rows = pd.DataFrame({"id": np.arange(3000), "embedding": list(vectors), "copies": 1, "size": 16, "shard": 0})
    graphs = vector_duplicates._build(rows)
    # Eight bytes for each number, and the links of a node.
    assert len(graphs["graph"][0]) < 3000 * (16 * 8 + 130)
    tracemalloc.start()
    found = vector_duplicates._search(0.95)(graphs, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    counts = found[found["a"] == found["b"]].set_index("a")["n"]
    assert counts.between(149 * 0.95, 149).mean() > 0.98 and len(found) < 2 * 3000
    assert peak < 50e6
