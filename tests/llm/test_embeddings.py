"""Embedding operators against brute force on small made-up vectors."""

import numpy as np

from fleetrisk.llm import embeddings, nearest


def test_links_and_classes_of_near_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 40))
    x = [c + rng.standard_normal(40) * 0.3 for c in centres for _ in range(25)]
    x += [x[0], x[0], x[3]]
    odd = [None, [], [0.0] * 40, [float("nan")] * 40, [None, *[1.0] * 39], [1.0, 2.0]]
    rows = [(i, v if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate([*x, *odd])]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket string")).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([got[i].n_links for i in range(len(x))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.9 * near.sum() > 0
    assert got[0].component_id == got[300].component_id == 0 and got[0].kept and not got[300].kept
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(len(x), len(rows)))


def test_top_products_are_exact(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.integers(-9, 9, (700, 6))
    x[50:80] = x[0]
    for name, size in (("SHARD_ROWS", 150), ("QUERY_ROWS", 20), ("LEAF_ROWS", 16)):
        monkeypatch.setattr(nearest, name, size)
    base = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [])], "vec_id long, vector array<long>")
    got = nearest.top_products(base, base.filter("vec_id % 10 = 0"), 7).collect()
    scores = x @ x.T
    for q in range(0, 700, 10):
        ids = np.array([i for i in range(700) if i != q])
        best = ids[np.lexsort((ids, -scores[q][ids]))[:7]]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [(r.rank, r.vec_id, r.score) for r in mine] == [(n, i, scores[q, i]) for n, i in enumerate(best, 1)]
    few = base.filter("vec_id < 3")
    assert nearest.top_products(few, few, 7).count() == 6
