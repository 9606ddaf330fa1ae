"""The stages before packing keep every sound document."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("lang", [None, "en"])
def test_documents_without_label_or_id_or_with_a_shared_id_stay(spark, scratch, lang):
    # made-up texts: three without id, two that share one, one copy, and two without letters
    text = lambda seed: " ".join(f"{seed}{i * i % 83}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("c")), (7, text("d")), (7, text("e")), (8, text("f")), (9, text("f")), (10, None), (11, "1 2")]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=key) == sorted(rows[:6], key=key)


def test_pieces_of_documents_with_one_id_can_be_told_apart(spark, scratch):
    # made-up documents: two texts share an id, one has none, one is a copy, two have no letters
    words = lambda n: " ".join(f"w{n}x{i}" for i in range(700))
    rows = [(7, words(1)), (7, words(2)), (None, words(3)), (9, words(1)), (10, None), (11, "12 %")]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    whole = {}
    for p in sorted(pieces, key=lambda p: (p.row, p.start)):
        assert p.start == whole.get((p.row, p.doc_id), 0)
        whole[p.row, p.doc_id] = p.start + p.length
    assert all(whole[p.row, p.doc_id] == p.doc_tokens for p in pieces)
    assert sorted(str(doc) for _, doc in whole) == ["7", "7", "None"]
