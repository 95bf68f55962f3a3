"""The whole corpus preparation over a small folder of tables made up here."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_remove_what_they_should(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(120)]
    passage = " ".join(f"b{i}" for i in range(12))
    docs = list(enumerate(texts))
    copy, near, leaked = (200, texts[0].replace(" ", "\n\t")), (201, texts[1] + " end"), (202, f"{passage} {texts[2][:90]}")
    toxic = [(300 + i, f"{' '.join(texts[i].split()[::-1])}. You are a filthy grubling.") for i in range(40)]
    rows = [(i, t, "en", "web") for i, t in [*docs, copy, near, leaked, *toxic, (None, None), (400, None)]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i >= 300)) for i, *_ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        left = {r.doc_id for r in kept.collect()}
        gone.append({r.doc_id for r in docs.collect()} - left)
        docs = docs.where(docs.doc_id.isin([i for i in left if i is not None]))
    assert gone[0] == {i for i, _ in toxic}
    assert gone[1] - {None} == {200} and gone[2] - {None} == {201} and gone[3] == {202}
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < result.count() <= len(texts) and "epochs" in result.columns
