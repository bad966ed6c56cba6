"""Long-run shares of the global risk classes implied by filing-to-filing moves.

Spark aggregates the mart into class counts and class-pair transition counts;
both are bounded by the fixed set of risk-class labels (at most 4 and 16
rows), so only those aggregates reach the driver, where the limit of the
averaged chain is computed on a matrix of at most 4 x 4.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .analysis import RISK_CLASS, risk_transitions


def transition_matrix(classes: list[str], pairs: dict[tuple[str, str], int]) -> np.ndarray:
    """Row-stochastic matrix; a class with no outgoing pair stays in place."""
    idx = {c: i for i, c in enumerate(classes)}
    counts = np.zeros((len(classes), len(classes)))
    for (a, b), n in pairs.items():
        counts[idx[a], idx[b]] += n
    out = counts.sum(axis=1)
    p = np.eye(len(classes))
    moving = out > 0
    p[moving] = counts[moving] / out[moving, None]
    return p


def cesaro_limit(p: np.ndarray, doublings: int = 60) -> np.ndarray:
    """lim (1/m) sum_{j<m} P^j, which exists for every finite chain, periodic ones included.

    Doubling: A_{2m} = (A_m + P^m A_m) / 2, with an error that shrinks like 1/m.
    Every power and average of a stochastic matrix is stochastic, so rows are
    renormalised after each step to stop rounding errors from compounding.
    """

    def stochastic(m: np.ndarray) -> np.ndarray:
        m = np.clip(m, 0.0, None)
        return m / m.sum(axis=1, keepdims=True)

    a = np.eye(p.shape[0])
    pm = stochastic(p)
    for _ in range(doublings):
        a = stochastic((a + pm @ a) / 2.0)
        pm = stochastic(pm @ pm)
    return a


def steady_state_shares(mart: DataFrame, spark: SparkSession) -> DataFrame:
    """Share of each class in the long run, starting from the mart's class mix."""
    class_counts = {r[RISK_CLASS]: r["n"] for r in mart.groupBy(RISK_CLASS).agg(F.count("*").alias("n")).collect()}
    pairs = {(r["from_class"], r["to_class"]): r["transitions"] for r in risk_transitions(mart).collect()}
    classes = sorted(class_counts)
    schema = T.StructType([T.StructField("class", T.StringType()), T.StructField("share", T.DoubleType())])
    if not classes:
        return spark.createDataFrame([], schema)
    total = float(sum(class_counts.values()))
    pi0 = np.array([class_counts[c] / total for c in classes])
    pi = pi0 @ cesaro_limit(transition_matrix(classes, pairs))
    return spark.createDataFrame([(c, float(s)) for c, s in zip(classes, pi)], schema)
