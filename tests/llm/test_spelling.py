"""Spelling variants, against a comparison of every two words."""

import random
import re
import zlib
from collections import Counter

import pytest

from fleetrisk.llm import spelling


def near(a, b):
    """One inserted, deleted or replaced character, by trying each place."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(rows, typo_rate):
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            if typo_rate and h % typo_rate == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    out, forms = {}, {}
    for w, n in words.items():
        others = sorted((-words[v], v) for v in words if near(w, v))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        forms[w] = form
        out[w] = [form, None, n, len(others), words[form] if form else None]
    for w in out:
        root = w
        while forms[root]:
            root = forms[root]
        out[w][1] = root
    return {w: tuple(r) for w, r in out.items()}


@pytest.mark.parametrize("tile", [3, 4096])
def test_variants_equal_a_comparison_of_every_two_words(spark, tile):
    rng = random.Random(7)
    words = ["".join(rng.choice(["ab", "é", "ÿ", "na", "x"]) for _ in range(rng.randrange(3, 7))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaa", "naïveté" * 30]
    words += [w[:i] + rng.choice(["", "q", w[i : i + 1] * 2]) + w[i + 1 :] for w in words for i in (0, len(w) // 2, len(w) - 1)]
    weights = [5 ** rng.randrange(6) for _ in words]
    texts = [None, "", "12 ½ ß", "ABABAB×÷ Éé日本abcdefg"] + [" ".join(rng.choices(words, weights, k=200)).upper() + "-" + " ".join(words) for _ in range(30)]
    texts.append("chained " * 300 + "chaimed " * 50 + "chaimd " * 8 + "haimd " * 9)  # each is near the one before alone
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, word string").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(table, typo_rate=23, tile=tile).collect()}
    want = expected(list(enumerate(texts)), 23)
    assert got == want and any(r[0] and r[1] != r[0] for r in want.values())


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "letters"), (1, "letters"), (None, "letters letters letters")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.variants(table, typo_rate=0).collect()] == [("letters", None, "letters", 5, 0, None)]
    assert spelling.variants(table.filter("false")).count() == 0
