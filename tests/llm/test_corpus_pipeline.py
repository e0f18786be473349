"""The five stages over a small made-up corpus: what must go goes, clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline
from glowcart.sources.tables import materialize


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    shared, leaked = prose(60), prose(30)
    clean = {k: prose(80) + "\n" + prose(50) for k in range(40)}
    texts = dict(clean)
    texts |= {100 + k: "### ".join(word() for _ in range(60)) for k in range(20)}  # junk
    texts |= {200: shared + "\n" + prose(70), 201: prose(70) + "\n" + shared}  # a passage in two documents
    texts |= {300: clean[0], 301: clean[1].replace(".", " indeed.", 1)}  # copies
    texts |= {400: prose(40) + " " + leaked + " " + prose(40)}
    rows = [(k, text, "en", "made-up", len(text)) for k, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(not 100 <= k < 200)) for k in texts], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    documents = spark.read.parquet(str(tmp_path / "documents.parquet"))
    docs, left = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == documents.columns
        if name == "lines":
            kept = {r.doc_id: r.text for r in docs.collect()}
            assert all(kept[k] == text for k, text in clean.items()) and shared in kept[200] and shared not in kept[201]
    assert left["quality"] == set(texts) - set(range(100, 120))
    assert left["benchmark_leaks"] == left["packing"] == {*clean, 200, 201}
