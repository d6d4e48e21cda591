"""Quality filters, licences and address rules on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shopseg.llm import licenses, quality_network as network, quality_rules as rules
from shopseg.llm.url_rules import SITE_RULES, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n ", "a", "a b", "a b c a b c", "a a a a a", "#x# |y| <z>\n#x# |y| <z>\n\n\n", "é ü\x0bß\x0cd\re é ü ß", "long " * 30_000]


def counts(text):
    words = WORD.findall(text or "")
    runs, covered = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if runs[tuple(words[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in rules.SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_word_counts(spark):
    rnd = random.Random(2)
    texts = ODD + [" ".join(rnd.choice("abcd") * rnd.randint(1, 2) for _ in range(rnd.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, n_words int")
    rows = rules.measured(docs).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    for text, *found, failed in rows:
        expected = counts(text)
        assert tuple(found) == expected, repr(text)[:80]
        assert failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def prose(rnd, words):
    return " ".join(rnd.choice(words) for _ in range(80))


def test_rules_keep_what_reads_like_trusted_texts(spark):
    rnd = random.Random(5)
    good, bad = [f"word{i}" for i in range(12)], [f"junk{i}%%" for i in range(12)]
    docs = spark.createDataFrame([(i, prose(rnd, bad if i % 10 == 0 else good)) for i in range(800)] + [(None, None)], "doc_id long, text string")
    ratios = rules.fit_ratios(docs, spark.createDataFrame([(i,) for i in range(1, 800, 2)] + [(None,)], "doc_id long"))
    kept = {r.doc_id for r in rules.judged(docs, ratios).filter("kept").select("row.doc_id").collect()}
    assert kept == {i for i in range(800) if i % 10}
    assert rules.fit_ratios(docs, spark.createDataFrame([], "doc_id long")) == [0.0] * rules.BUCKETS
    assert rules.judged(docs.limit(0), ratios).count() == 0


def test_network_gradients():
    rng = np.random.default_rng(4)
    w = {k: v.astype(float) for k, v in network.new_weights(rng).items()}
    chunks, starts, labels = rng.integers(0, 256, (5, network.CHUNK)), np.array([0, 1, 3]), np.array([0.0, 1.0, 1.0])

    def loss():
        p = network._forward(w, chunks, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in network._gradients(w, chunks, starts, labels).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value = w[name][at]
        w[name][at] = value + 1e-6
        up = loss()
        w[name][at] = value - 1e-6
        assert abs((up - loss()) / 2e-6 - slope[at]) < 1e-3 * max(1, abs(slope[at])), name
        w[name][at] = value


def test_deciding_chunks_give_the_score_of_the_whole_text():
    rng = np.random.default_rng(8)
    w = network.new_weights(rng)
    texts = ["".join(map(chr, rng.integers(32, 127, n))) for n in (0, 90, 4_000, 200_000)]
    parts = network.deciding_chunks(w, [network.chunks_of(t) for t in texts])
    assert all(len(p) <= network.HIDDEN for p in parts)
    for text, part in zip(texts, parts):
        whole = max_of_plain_loop(w, text)
        assert abs(network._forward(w, part, np.array([0]))["score"][0] - whole) < 1e-5
        assert abs(network.score_texts(w, [text])[0] - whole) < 1e-5


def max_of_plain_loop(w, text):
    """The network's score, one chunk and one filter position at a time."""
    best = np.zeros(network.HIDDEN)
    for chunk in network.chunks_of(text):
        blocks = [np.concatenate([w["bytes"][b] for b in chunk[i:i + network.STEP]]) for i in range(0, network.CHUNK, network.STEP)]
        seen = np.array([np.maximum(a @ w["near"] + b @ w["far"] + w["bias"], 0) for a, b in zip(blocks, blocks[1:])])
        best = np.maximum(best, np.concatenate([seen.max(axis=0), seen.mean(axis=0)]) @ w["mix"] + w["mix_bias"])
    return 1 / (1 + np.exp(-(best @ w["out"] + w["out_bias"][0])))


def test_chunks_cover_whole_texts():
    for n in (0, 1, 511, 512, 513, 5000):
        text = "".join(chr(33 + i % 90) for i in range(n))
        assert set(network.chunks_of(text).ravel()) - {0} == {ord(c) for c in text}
        assert n <= 512 or bytes(network.chunks_of(text)[-1]).decode() == text[-512:]


def test_network_accuracy_on_held_out_documents(spark, tmp_path):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = network.scored_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.join(labels, "doc_id").filter("held_out").groupBy("quality").agg(F.avg(F.col("predicted").cast("double"))).collect()
    share = dict(map(tuple, rows))
    assert share[1] > 0.98 and share[0] < 0.1


def test_network_scores_odd_texts():
    scores = network.score_texts(network.train([], []), ODD)
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_licences(spark):
    bsd = ("Redistributions of source code must retain the above copyright notice. Redistributions in binary form\nmust reproduce "
           "the above copyright notice.")
    names = " Neither the names of its contributors may be used to endorse or promote products derived from this software."
    texts = [None, "", "No terms here.", "Licensed under CC BY-NC 4.0.", "Text.\nReleased under the MIT License. More.", bsd, bsd + names,
             "This work is licensed under the GNU General Public License, version 3.", "All rights reserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("licences", F.lit(1))
    rows = {r.doc_id: (r.licences, r.unexplained) for r in licenses.found_licences(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == [
        ([], 0), ([], 0), ([], 0), (["CC-BY-NC-4.0"], 0), (["MIT"], 0), (["BSD-2-Clause"], 0), (["BSD-3-Clause"], 0), (["GPL-3.0"], 0), ([], 1)]
    assert all(any(k in phrase for k in licenses.KEYWORDS) for phrase, _ in licenses.SENTENCES)


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in licenses.found_licences(docs).orderBy("doc_id").collect()]


def test_licence_notices_and_tags(spark):
    notice = ("This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as "
              "published by\n * the Free Software Foundation{} either version {} of the License, or\n * (at your option) any later version.")
    cases = {
        notice.format("", ",", "3"): ["GPL-3.0"], notice.format("", ";", "2"): ["GPL-2.0"], notice.format("Lesser ", ";", "2.1"): ["LGPL-2.1"],
        notice.format("Affero ", ",", "3"): ["AGPL-3.0"], "// SPDX-License-Identifier: GPL-2.0-or-later OR MIT\nint a;": ["GPL-2.0", "MIT"],
        "# SPDX-License-Identifier: Apache-2.0\n# Written with MIT": ["Apache-2.0"], '{"license": "MIT"}': ["MIT"],
        "subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"], "GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "To the extent possible under law: CC0 1.0 Universal": ["CC0-1.0"], "Creative Commons Attribution-ShareAlike 3.0 Unported": ["CC-BY-SA-3.0"],
        "https://creativecommons.org/licenses/by-nc-nd/2.5/": ["CC-BY-NC-ND-2.5"], "under the GNU General Public License": [],
        "Sie kam mit der License: danach ging sie mit ihm.": [], "He left MIT. License plates cost 2 dollars.": []}
    assert dict(zip(cases, found(spark, cases))) == cases


def test_every_licence_of_a_sentence(spark):
    texts = ["Code released under the MIT License\nDocs licensed under CC BY 4.0", "Licensed under either of Apache License, Version 2.0 or MIT license.",
             "Under the GNU General Public License version 2 or the Mozilla Public License version 1.1"]
    assert found(spark, texts) == [["CC-BY-4.0", "MIT"], ["Apache-2.0", "MIT"], ["GPL-2.0", "MPL-1.1"]]


def test_licences_with_like_words_and_other_notices_between(spark):
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    isc = f"{grant}, provided that the above copyright notice and this permission notice appear in all copies."
    source, binary = ("Redistributions of source code must retain the above copyright notice.",
                      "Redistributions in binary form must reproduce the above copyright notice.")
    names = "It may not be used to endorse or promote products derived from this software."
    texts = [f"{grant}.\n\nTHE SOFTWARE IS PROVIDED AS IS", isc, f"ISC License\n\n{isc}", f"BSD Zero Clause License\n\n{grant}.",
             f"{source} All rights reserved. {binary}", f"{source} All rights reserved. {binary} Docs are under CC BY 4.0. {names}",
             f"{source} {binary} {source} All rights reserved. {binary} {names}", f"{binary} {source}", "All rights reserved. " * 20_000 + isc]
    assert found(spark, texts) == [["0BSD"], ["ISC"], ["ISC"], ["0BSD"], ["BSD-2-Clause"], ["BSD-3-Clause", "CC-BY-4.0"],
                                   ["BSD-2-Clause", "BSD-3-Clause"], [], ["ISC"]]
    assert found(spark, []) == []


def test_licence_names_across_lines(spark):
    assert found(spark, ["Creative\nCommons Attribution 4.0 International", "All rights\nreserved", "_CC\nBY 4.0_"]) == [["CC-BY-4.0"], [], ["CC-BY-4.0"]]


def test_url_rules(spark):
    cases = {None: ("", "", None, "allow"), "no mark": ("", "", None, "allow"), "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
             "http://example.net/de/": ("example.net", "/de/", "net/", "block"), "http://example.net": ("example.net", "", None, "allow"),
             "http://example.net?x=/": ("example.net", "", None, "allow"), "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
             "http://m.example.com/de/1": ("m.example.com", "/de/1", "example.com/de/", "block"), "http://x.org/fr": ("x.org", "/fr", None, "allow"),
             "http://x.org/fr/#a": ("x.org", "/fr/", "org/fr/", "allow"), "http://x.net:80/": ("x.net:80", "/", None, "allow")}
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    rows = pages.select("url", judge_urls(F.col("url"), SITE_RULES, spark).alias("j")).select("url", "j.*").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == cases
