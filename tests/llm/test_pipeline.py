"""All stages of corpus preparation over a small corpus made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline

WORDS = {"good": [f"calm{i}" for i in range(300)], "toxic": [f"vile{i}" for i in range(300)]}


def stored(spark, folder, docs, labels):
    rows = [(i, text, "en", "web", len(text or "")) for i, text in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_clean_documents_come_through_once(spark, tmp_path):
    draw = random.Random(4)
    text = lambda kind: " ".join(draw.choices(WORDS[kind], k=80))
    good, toxic = [(i, text("good")) for i in range(60)], [(100 + i, text("toxic")) for i in range(20)]
    copies = [(200 + i, good[i][1]) for i in range(10)] + [(300, good[0][1] + " end")]
    short = [(400, "too short"), (401, None), (402, "")]
    labels = [(i, 1, 0) for i, _ in good] + [(i, 1, 1) for i, _ in toxic]
    pieces = corpus_pipeline.run(spark, stored(spark, tmp_path, good + toxic + copies + short, labels)).collect()
    held = defaultdict(int)
    for p in pieces:
        held[p["doc_id"]] += p["length"]
    assert all(held[p["doc_id"]] == p["doc_tokens"] for p in pieces)
    assert not {i for i in held if i >= 200}
    assert len({i for i in held if i < 60}) >= 57 and len({i for i in held if i >= 100}) <= 2


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, [], [])).count() == 0
