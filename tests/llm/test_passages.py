"""Removal of repeated word passages, against a count of every window."""

import random

import pytest

from fleetrisk.llm import passages


def expected(rows, length):
    """Kept words by brute force, for rows in the order of their ids."""
    seen, out = set(), {}
    for doc, text in rows:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        out[doc] = (len(words), " ".join(w.decode() for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("bits", [16, 28])
def test_kept_words_equal_a_count_of_every_window(spark, bits):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["a", "bb", "ça", "D,", "e f", "g "]) for _ in range(n))
    passage = some(70)
    texts = [None, "", " \t\n", some(19), "x " * 60, some(40) + " " + passage + "\n" + some(30), passage.replace(" ", " \r\n"), passage[: len(passage) // 2]]
    texts += [some(30) + " " + passage + " " + some(25) for _ in range(30)] + [some(3000)] * 3
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, start string, a int").repartition(5)
    got = {r.doc_id: r for r in passages.remove_repeats(table, bits=bits).collect()}
    want = expected(rows, 20)
    assert {i: (r.n_words, r.kept) for i, r in got.items()} == want
    assert all(r.n_words - sum(x.end - x.start for x in r.removed) == len(r.kept.encode().split()) for r in got.values())


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(40))
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0), len(r.kept.split())) for r in passages.remove_repeats(table).collect())
    assert got == [(0, 40), (1, 40), (1, 40), (2, 0)]
    assert passages.remove_repeats(table.filter("false")).count() == 0
