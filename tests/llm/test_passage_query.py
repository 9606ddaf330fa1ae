"""The query over a folder of tables derives its counts and digests from the operator's own output."""

import hashlib

from fleetrisk.llm import queries


def test_removed_words_and_digest_of_what_is_kept(spark, scratch):
    passage = [f"w{i}" for i in range(25)]
    texts = {1: " ".join(passage), 2: "new\t" + " ".join(passage[:22]) + "\nend", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.unrepeated_passages(spark, scratch).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {1: (25, 0, digest(texts[1])), 2: (24, 22, digest("new end")), 3: (0, 0, digest(""))}
