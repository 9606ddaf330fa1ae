"""Language-model scores against counts kept in plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from fleetrisk.llm import ngrams


def by_hand(texts: list[str | None], order: int, min_count: int) -> list[tuple[int, float]]:
    """Every word's score, looked up from the longest n-gram down, with the text's own counts taken off."""
    split = [(t or "").lower().split() for t in texts]

    def counted(words: list[str]) -> Counter:
        runs = Counter(tuple(words[i:i + k]) for k in range(1, order + 1) for i in range(len(words) - k + 1))
        runs[()] = len(words)
        return runs

    everything = sum(map(counted, split), Counter())
    found = []
    for words in split:
        own, total = counted(words), 0.0
        for end in range(1, len(words) + 1):
            factor = 1.0
            for start in range(max(0, end - order), end):
                run = tuple(words[start:end])
                n, before = everything[run] - own[run], everything[run[:-1]] - own[run[:-1]]
                if n >= min_count or len(run) == 1:
                    break
                factor *= 0.4
            total += math.log(factor * max(n, 1) / max(before, 1))
        found.append((len(words), total))
    return found


@pytest.mark.parametrize(("order", "min_count", "block_bytes"), [(3, 1, 1 << 24), (3, 1, 300), (4, 2, 500), (1, 1, 900)])
def test_scores_equal_those_counted_by_hand(spark, order, min_count, block_bytes):
    rng = random.Random(order)
    words = ["a", "B", "c", "dé", "É", "f", "rare%d"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))).replace("%d", str(i % 7)) for i in range(60)]
    texts += [None, "", " \n\t", "one", "seen nowhere else", texts[0], texts[0], "a B " * 3000]
    # ids are shared or missing, and other columns have the names that the operator uses itself
    rows = [(str(i), i // 2 if i % 5 else None, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "key string, doc_id long, text string, block int, id string").repartition(5)
    got = {r.key: r for r in ngrams.score(docs, "key", order=order, min_count=min_count, block_bytes=block_bytes).collect()}
    assert len(got) == len(texts)
    for i, (n, total) in enumerate(by_hand(texts, order, min_count)):
        row = got[str(i)]
        assert row.n_words == n and row.log_score == pytest.approx(total, rel=1e-9, abs=1e-9)
        assert row.mean_log_score == (pytest.approx(total / n) if n else None)
    assert sorted(r.log_score for r in ngrams.score(docs, order=order, min_count=min_count).collect()) == pytest.approx(
        sorted(r.log_score for r in got.values())
    )


def test_an_empty_table_has_no_scores(spark):
    assert ngrams.score(spark.createDataFrame([], "doc_id long, text string")).collect() == []
