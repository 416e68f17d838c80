"""The pipeline over a small corpus whose faults are known."""

import random

import corpus_pipeline


def test_each_decision_takes_effect(spark, workdir):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    clean = [text(80) for _ in range(300)]
    passage = text(15)
    # Made-up words stand for abuse.
    toxic = [f"{text(10)} zorgle quvvix {text(10)} zorgle" for _ in range(120)]
    planted = [clean[0], clean[1].replace(" ", "\n"), clean[2] + " more", f"{clean[3]} {passage} {text(30)}", None, "", ""]
    texts = clean + toxic + planted
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)]
    folder = f"{workdir}/tables"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(300 <= i < 420)) for i in range(420)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id", "text", "lang", "source", "n_chars"]
    for k, (name, function) in enumerate(corpus_pipeline.STAGES[:-1]):
        function(spark, docs, folder).write.parquet(f"{workdir}/{k}")
        docs = spark.read.parquet(f"{workdir}/{k}")
        assert docs.columns == columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(300), 423, 424}
    assert passage not in kept[423].text and kept[423].text.startswith(clean[3]) and kept[423].n_chars == len(kept[423].text)
    assert all(kept[i].text == clean[i] for i in range(300))

    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in encoded} == set(kept) and all(r.restored for r in encoded)


def test_empty_documents(spark, workdir):
    spark.createDataFrame([], "doc_id long, text string, n_chars int").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
