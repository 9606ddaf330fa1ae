"""Concordance from counts against every pair enumerated by brute force."""

import itertools
import random

import pytest

from fleetrisk.operators import cox
from fleetrisk.operators.evaluation import concordance


def _brute(rows, key, event, only=None):
    """(comparable, concordant, tied) over all pairs of one model's rows."""
    use = [r for r in rows if (only is None or r["comp"] == only) and r["end"] is not None
           and r[f"{key}_partial_hazard"] is not None and r[event] is not None]
    comp = conc = tied = 0
    for a, b in itertools.permutations(use, 2):
        if a[event] == 1 and b[event] == 0 and a["end"] == b["end"]:
            comp += 1
            sa, sb = a[f"{key}_partial_hazard"], b[f"{key}_partial_hazard"]
            conc += sa > sb
            tied += sa == sb
    return comp, conc, tied


@pytest.mark.parametrize("seed", [3, 11])
def test_counts_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        row = {"end": rng.choice([1, 2, 3, 4, None]), "comp": rng.choice(["a", "b"])}
        for k in ("a", "b"):
            row[f"{k}_partial_hazard"] = rng.choice([0.5, 1.0, 1.5, 2.0, None])  # few values: many ties
            row[f"{k}_failure"] = rng.choice([0, 0, 0, 1, None])
        row["component_failure"] = rng.choice([0, 1])
        rows.append(row)
    schema = "end int, comp string, a_partial_hazard double, a_failure int, b_partial_hazard double, b_failure int, component_failure int"
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    specs = [
        cox.ModelSpec("a", "a_failure", ["x"]),
        cox.ModelSpec("b", "component_failure", ["x"], only=("comp", "b")),
    ]
    got = {r.model_key: r for r in concordance(df, specs).collect()}
    for spec, event, only in ((specs[0], "a_failure", None), (specs[1], "component_failure", "b")):
        comp, conc, tied = _brute(rows, spec.key, event, only)
        r = got[spec.key]
        assert (r.comparable_pairs, r.concordant_pairs, r.tied_pairs) == (comp, conc, tied)
        assert r.concordance == pytest.approx((conc + tied / 2) / comp)


def test_model_without_pairs(spark):
    df = spark.createDataFrame([(1, 1.0, 0), (2, 2.0, 0)], "end int, m_partial_hazard double, m_failure int")
    r = concordance(df, [cox.ModelSpec("m", "m_failure", ["x"])]).first()
    assert (r.n_events, r.comparable_pairs) == (0, 0) and r.concordance is None


def test_perfect_and_reversed_rankings(spark):
    rows = [(t, float(s), int(s == 9)) for t in (1, 2) for s in (1, 5, 9)]
    df = spark.createDataFrame(rows, "end int, m_partial_hazard double, m_failure int")
    assert concordance(df, [cox.ModelSpec("m", "m_failure", ["x"])]).first().concordance == 1.0
    df2 = df.selectExpr("end", "-m_partial_hazard AS m_partial_hazard", "m_failure")
    assert concordance(df2, [cox.ModelSpec("m", "m_failure", ["x"])]).first().concordance == 0.0
