"""Cross-validated penalties: held-out likelihoods against a direct calculation."""

import math

import numpy as np
import pytest

from fleetrisk.operators import cox
from fleetrisk.plans.penalty import FOLDS, cross_validate


def efron(rows, coef):
    """Partial log-likelihood of ``(start, end, event, x)`` rows, term by term."""
    total = 0.0
    for t in {end for _, end, event, _ in rows if event}:
        at_risk = sum(math.exp(coef @ x) for start, end, _, x in rows if start < t <= end)
        failed = [x for _, end, event, x in rows if event and end == t]
        ties = sum(math.exp(coef @ x) for x in failed)
        total += sum(coef @ x - math.log(at_risk - i / len(failed) * ties) for i, x in enumerate(failed))
    return total


def test_left_out_machines_are_judged_by_the_other_folds(spark):
    rng = np.random.default_rng(6)
    rows = []
    for machine in range(40):
        # model1 occurs in a single fold, and one machine's age is unknown
        age, model = int(rng.integers(0, 20)), "model1" if machine % FOLDS == 2 else f"model{2 + machine % 2}"
        for day in range(25):
            flag = int(rng.random() < 0.2)
            rows.append((machine, day, day + 1, int(rng.random() < 0.02 + 0.2 * flag), flag, None if machine == 7 else age, model))
    table = spark.createDataFrame(rows, "machineID long, start int, end int, failed int, flag int, age int, model string")
    spec = cox.ModelSpec("c", "failed", ["age", "flag"])
    got, fits = cross_validate(table, [spec], penalizers=(0.001, 0.1))
    coefs = {(r.model_key, r.penalizer, r.term): r.coef for r in fits.collect()}
    terms = ["age", "model_1", "model_2", "flag"]
    for key, penalizer, found in got:
        want = 0.0
        for fold in range(FOLDS):
            mine = [
                (s, e, f, np.array([age, model == "model2", model == "model3", flag], float))
                for m, s, e, f, flag, age, model in rows
                if m % FOLDS == fold and age is not None
            ]
            want += efron(mine, np.array([coefs[f"{fold}/{key}", penalizer, t] for t in terms]))
        assert found == pytest.approx(want)
    # each fold's coefficients are those of a fit to the other machines alone
    alone = cox.fit_cox(table.filter("machineID % 5 <> 3"), [spec], penalizer=0.1).params["c"]["coef"]
    assert [coefs["3/c", 0.1, t] for t in terms] == pytest.approx(alone, rel=1e-6)
