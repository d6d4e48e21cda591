"""The corpus pipeline on small made-up documents with planted faults."""

import random

import corpus_pipeline


def test_all_stages_on_planted_documents(spark, tmp_path):
    rnd = random.Random(3)
    good, bad = [f"word{i}" for i in range(300)], [f"junk{i}%%" for i in range(300)]
    prose = lambda words, n: "".join(" ".join(rnd.choice(words) for _ in range(10)) + ". " for _ in range(n))
    texts = {i: prose(bad if i % 4 == 0 else good, 12) for i in range(1, 401)}
    passage = prose(good, 9)
    texts |= {501: texts[1], 502: texts[1].upper(), 503: None, 504: "", 505: texts[2] + passage, 506: texts[3] + passage}
    docs = [(i, t, "made-up", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(1, 401)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    kept, columns = spark.read.parquet(str(tmp_path / "documents.parquet")), ["doc_id", "text", "source", "lang", "n_chars"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r.text for r in kept.collect()}
        kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), "test-stage")
        assert kept.columns == columns
        assert {r.doc_id for r in kept.collect()} <= set(before), name
    left = {r.doc_id: r.text for r in kept.collect()}
    clean = {i for i in range(1, 401) if i % 4}
    assert not {i for i in range(1, 401) if i % 4 == 0} & set(left)
    assert len(clean & set(left)) >= 0.97 * len(clean)
    assert not {501, 502, 503, 504} & set(left)
    assert sum(passage[:200] in (left.get(i) or "") for i in (505, 506)) <= 1

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left)
    assert all(r.offset + r.length <= 4096 for r in packed)
