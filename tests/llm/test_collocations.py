"""Phrases and their scores against plain counting."""

import random
import re
from collections import Counter

from shopseg.llm.collocations import SCORE, collocations, phrase_counts, strongest


def plain_collocations(rows, least, longest=5):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {}
    candidates = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, words[i:j], a) for (lang, words), a in candidates.items() for i in range(len(words)) for j in range(i + 1, len(words) + 1)
              if j - i < len(words)}
    for (lang, words), a in candidates.items():
        if (lang, words, a) not in inside:
            n = totals[lang]
            score, k = min((1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words)))
            found[lang, " ".join(words)] = (a, counts[lang, words[:k]], counts[lang, words[k:]], n, score)
    return found


def test_collocations_equal_plain_counts(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(12)] + ["É", "Ça", "字", "new", "york", "New York city", "a-b", "\x00", "x" * 300]
    text = lambda: "".join(rnd.choice(words) + rnd.choice([" "] * 9 + ["  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(rnd.randrange(0, 60)))
    rows = [(rnd.choice(["en", "de", "DE", None, "und", ""]), text()) for _ in range(400)] + [("en", None), ("en", ""), ("fr", "  ..")]
    rows += [("en", "same line here all over again")] * 50 + [("en", "go " * 500)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS phrase", "3 AS words").repartition(5)
    expected = plain_collocations(rows, 8)
    found = collocations(docs, 8)
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found.collect()} == expected
    assert len(expected) > 100
    for lang in ("en", "und"):
        order = sorted((-v[4], -v[0], p.encode()) for (at, p), v in expected.items() if at == lang)[:7]
        first = sorted((r["rank"], r.phrase) for r in strongest(found, 7).filter(f"lang = '{lang}'").collect())
        assert first == [(i + 1, p.decode()) for i, (_, _, p) in enumerate(order)]


def test_phrases_with_one_fingerprint_are_told_apart(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["en", "de"]), " ".join(f"w{rnd.randrange(9)}" for _ in range(60))) for _ in range(60)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    counts = [sorted(map(tuple, phrase_counts(docs, 9, 3, width).collect())) for width in (64, 9)]
    assert counts[0] == counts[1] and len(counts[0]) > 150


def test_collocations_of_an_empty_table(spark):
    assert strongest(collocations(spark.createDataFrame([], "lang string, text string"))).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, part = 3 * 10**12, 10**14 + 7, 3 * 10**12 + 1
    score = spark.sql(f"SELECT {SCORE} AS score FROM VALUES ({a}L, {n}L, {part}L, {part}L) AS t(a, n, l, r)")
    assert score.first().score == 1000 * a * n // (part * part)
