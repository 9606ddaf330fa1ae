"""Resampling towards a target, against plain counts of every run of words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from fleetrisk.llm import checksums, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected(rows, target):
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(buckets(text)[1])
    for text in target:
        t.update(buckets(text)[1])
    big_s, big_t, out = s.total(), t.total(), {}
    for doc, text in rows:
        words, found = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = (words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-score, doc) for doc, (words, _, _, score) in out.items() if words >= 20)
    ranks = {doc: i + 1 for i, (_, doc) in enumerate(able[: 5 * len(able) // 100])}
    return {doc: (*row, ranks.get(doc)) for doc, row in out.items()}


def test_weights_and_ranks_equal_plain_counts(spark):
    rng = random.Random(5)
    vocabulary = ["the", "Of", "été", "x1", "ÉTÉ", "new-word", "a.b", "日本", "long" * 40, "q"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = [some(9), some(2), some(1), "", " - "]
    texts = [None, "", "\n\n", "one", "one\ntwo\nthree\nfour", "a\r\nb\n\nc " + "w" * 5000, some(9) + "\n"]
    texts += ["\n".join(rng.choice(shared) if rng.random() < 0.6 else some(rng.randrange(12)) for _ in range(rng.randrange(12))) for _ in range(150)]
    target = ["the of\nthe", None, "", some(30)]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, weight string").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in resampling.resample(table, wanted).collect()}
    assert got == expected(list(enumerate(texts)), target)
    assert sum(r[4] is not None for r in got.values()) >= 4


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "word " * 30
    table = spark.createDataFrame([(i, text) for i in [1, 1, None, *range(2, 40)]], "doc_id long, text string")
    nothing = table.filter("false")
    got = resampling.resample(table, nothing).collect()
    assert len(got) == 41 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert [(r.score, r["rank"]) for r in got if r.doc_id is None] == [(None, None)]
    assert resampling.resample(nothing, table).count() == 0


def test_joined_checksums():
    left, right = [b"", b"a", b"ab " * 90, b"x"], [b"b", b"", b"z" * 1000, b" y"]
    crc = lambda parts: np.array([zlib.crc32(p) for p in parts], np.uint32)
    got = checksums.joined(crc(left), crc(right), np.array([len(r) for r in right]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in zip(left, right)]
