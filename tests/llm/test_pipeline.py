"""The corpus pipeline over a small data folder."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        assert 0.7 * count < docs.count() <= count
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_stages_act_on_what_they_look_for(spark, data_root):
    """The credential is made up for the test."""
    folder, larger = f"{data_root}/sf0.01", f"{data_root}/sf0.1"  # the smaller has few toxic texts to learn from
    read = lambda name, root=folder: spark.read.parquet(f"{root}/{name}.parquet")
    passage = max((r["text"] for r in read("benchmark").collect() if r["text"]), key=len)
    filler = lambda seed: " ".join(f"{a}{seed}{b}" for a in ("harbour", "cargo", "deck", "tide") for b in "abcdefghijkl")
    planted = {
        -1: filler("x"),
        -2: filler("x") + " end",
        -3: f"{filler('y')} {passage} {filler('z')}",
        -4: f"{filler('v')} password = hunter2222 {filler('w')}",
    }
    rows = spark.createDataFrame([*planted.items()], "doc_id long, text string")
    docs, more = (read("documents", x).unionByName(rows, allowMissingColumns=True) for x in (folder, larger))
    toxic, near, benchmark, secrets, packing = (stage for _, stage in corpus_pipeline.STAGES)

    labelled = read("labels", larger).where("toxic = 1").select("doc_id").distinct()
    kept = toxic(spark, more, larger).checkpoint()
    assert kept.join(labelled, "doc_id").count() < 0.1 * more.join(labelled, "doc_id").count()
    assert kept.where("doc_id < 0").count() == len(planted)

    kept = near(spark, docs, folder).checkpoint()
    texts = {r["doc_id"]: r["text"] for r in kept.where("doc_id < 0").collect()}
    assert len(texts) == 3 and {-3, -4} < texts.keys()

    kept = secrets(spark, benchmark(spark, kept.where("doc_id < 0"), folder), folder)
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts[-3].replace(".", "").split() == f"{filler('y')} {filler('z')}".split()
    assert texts[-4] == f"{filler('v')} [secret] {filler('w')}"
    assert packing(spark, kept, folder).select("doc_id").distinct().count() == 3
