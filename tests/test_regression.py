"""Least squares against a plain fit; the numbers are made up."""

import numpy as np
import pytest

from sluice.plans.regression import ASPECTS, complaint_drivers, least_squares


def test_fit_equals_plain_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(4, 0.5, (40, 6))
    y = np.exp(x @ [-1, 0, 0.5, 0, 0, 0.2] / 2 + rng.normal(0, 0.1, 40) + 2) - 1
    # Each bank has two rows with its values on either side of the average, and one without ratings.
    rows = []
    for i, values in enumerate(x.tolist()):
        rows += [(str(i), *[v + d for v in values]) for d in (-0.25, 0.25)] + [(str(i), *[None] * 6)]
    rows += [("only five", *[1.0] * 5, None), (None, *[1.0] * 6), ("no index", *[1.0] * 6)]
    matched = spark.createDataFrame(rows, "CNPJ string, " + ", ".join(f"{a} double" for a in ASPECTS))
    index = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate(y)] + [("only five", 1.0)], "cnpj string, idx double")
    found = complaint_drivers(matched, index).collect()
    full = np.c_[x, np.ones(40)]
    beta, residuals, *_ = np.linalg.lstsq(full, np.log1p(y))
    errors = np.sqrt(residuals[0] / (40 - 7) * np.diag(np.linalg.inv(full.T @ full)))
    assert [r.aspect for r in found] == ASPECTS and {r.n_banks for r in found} == {40}
    assert [r.coefficient for r in found] == pytest.approx(beta[:6].tolist()) and [r.std_error for r in found] == pytest.approx(errors[:6].tolist())


def test_undetermined_fits(spark):
    rows = [(float(i), float(i * i), float(2 * i), 1.0, float(i % 3)) for i in range(6)]
    table = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    nothing = [None, None]
    assert least_squares(table, ["a", "c"], "y") == (6, nothing, nothing)
    assert least_squares(table, ["a", "d"], "y") == (6, nothing, nothing)
    assert least_squares(table.limit(0), ["a", "b"], "y") == (0, nothing, nothing)
    n, coefficients, errors = least_squares(table.where("a < 3"), ["a", "b"], "y")
    assert (n, errors) == (3, nothing) and coefficients == pytest.approx([1, 0], abs=1e-9)
