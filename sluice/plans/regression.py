"""Which aspects of employee satisfaction go with fewer upheld complaints, the others held equal."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASPECTS = ["CULTURA_E_VALORES", "DIVERSIDADE_E_INCLUSAO", "QUALIDADE_DE_VIDA", "ALTA_LIDERANCA", "REMUNERACAO_E_BENEFICIOS", "OPORTUNIDADES_DE_CARREIRA"]


def least_squares(rows: DataFrame, features: list[str], target: str) -> tuple[int, list[float | None], list[float | None]]:
    """Fit ``target`` by ``features`` and a constant over all rows: the number of rows, and each feature's
    coefficient and standard error. None where they aren't determined.

    Spark sums up the covariances of all pairs of columns in one pass; only those few numbers are solved here.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n, *sums = rows.agg(F.count(F.lit(1)), *[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).first()
    k, nothing = len(features), [None] * len(features)
    if n <= k:
        return n, nothing, nothing
    covariance = np.zeros((k + 1, k + 1))
    for (i, j), value in zip(pairs, sums, strict=True):
        covariance[i, j] = covariance[j, i] = value
    spread = np.sqrt(np.diag(covariance)[:k])
    if not spread.all():
        return n, nothing, nothing
    related = covariance[:k, :k] / np.outer(spread, spread)
    if np.linalg.eigvalsh(related)[0] < 1e-10:  # some feature follows from the others
        return n, nothing, nothing
    inverse = np.linalg.inv(related) / np.outer(spread, spread)
    coefficients = inverse @ covariance[:k, k]
    if n == k + 1:
        return n, coefficients.tolist(), nothing
    residuals = n * max(0.0, covariance[k, k] - coefficients @ covariance[:k, k])
    errors = np.sqrt(residuals / (n - k - 1) * np.diag(inverse) / n)
    return n, coefficients.tolist(), errors.tolist()


def complaint_drivers(matched: DataFrame, complaint_index: DataFrame) -> DataFrame:
    """One row per aspect: ``aspect``, ``n_banks``, ``coefficient`` (below 0 where better ratings go with
    fewer complaints) and ``std_error``, from a fit of ln(1 + idx) over banks.

    ``matched`` are banks matched to employers; a bank's value is the average of its ratings.
    ``complaint_index`` has each bank's ``idx`` by ``cnpj``. Banks without one of the six aspects or without
    an index are left out.
    """
    ratings = matched.groupBy(F.col("CNPJ").alias("cnpj")).agg(*[F.avg(a).alias(a) for a in ASPECTS]).dropna()
    banks = ratings.join(complaint_index, "cnpj").select(*ASPECTS, F.log1p("idx").alias("complaints"))
    n, coefficients, errors = least_squares(banks, ASPECTS, "complaints")
    rows = [(a, n, c, e) for a, c, e in zip(ASPECTS, coefficients, errors, strict=True)]
    return matched.sparkSession.createDataFrame(rows, "aspect string, n_banks long, coefficient double, std_error double")
