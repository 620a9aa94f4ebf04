"""Ridge regressions fitted per group from sufficient statistics.

Fitting needs only each group's count, means and covariances, which are
algebraic aggregates: one ``groupBy`` computes them with partial
aggregation before the shuffle, so a group holding a third of all rows
costs no more shuffle than any other. The small per-group systems are
then solved in one pandas pass over the statistics (one row per group),
for every penalty at once.

Model: ``y = b0 + sum_k b_k x_k`` minimising
``sum (y - b0 - sum_k b_k x_k)^2 + lambda * sum_k b_k^2``; ``b0`` is not
penalised, so the system is solved on centred data:
``b = (Sxx + lambda I)^-1 Sxy`` and ``b0 = mean(y) - mean(x) . b``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stat_name(kind: str, i: int, j: int | None = None) -> str:
    return f"_{kind}_{i}" if j is None else f"_{kind}_{i}_{j}"


def fit_ridge(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], target: str, lambdas: Sequence[float]
) -> DataFrame:
    """``keys, lambda, n_fit, coef`` with ``coef = [b0, b1, ..., bk]`` per group and penalty.

    ``rows`` must hold only complete fit rows (every feature and the target
    a number).
    """
    keys, features = list(keys), list(features)
    k = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("_n"), F.avg(y).alias("_my")]
    aggs += [F.avg(x[i]).alias(_stat_name("mx", i)) for i in range(k)]
    aggs += [F.covar_pop(x[i], x[j]).alias(_stat_name("cxx", i, j)) for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(x[i], y).alias(_stat_name("cxy", i)) for i in range(k)]
    stats = rows.groupBy(*keys).agg(*aggs)
    penalties = [float(v) for v in lambdas]

    def solve(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        import numpy as np

        for batch in batches:
            out = []
            for rec in batch.to_dict("records"):
                n = int(rec["_n"])
                mx = np.array([rec[f"_mx_{i}"] for i in range(k)], dtype=float)
                sxx = np.zeros((k, k))
                for i in range(k):
                    for j in range(i, k):
                        sxx[i, j] = sxx[j, i] = rec[f"_cxx_{i}_{j}"] * n
                sxy = np.array([rec[f"_cxy_{i}"] * n for i in range(k)], dtype=float)
                for lam in penalties:
                    b = np.linalg.solve(sxx + lam * np.eye(k), sxy)
                    b0 = rec["_my"] - float(mx @ b)
                    out.append({**{c: rec[c] for c in keys}, "lambda": lam, "n_fit": n, "coef": [b0, *b.tolist()]})
            yield pd.DataFrame(out, columns=[*keys, "lambda", "n_fit", "coef"])

    key_fields = ", ".join(f"`{c}` {stats.schema[c].dataType.simpleString()}" for c in keys)
    schema = f"{key_fields}, lambda double, n_fit long, coef array<double>"
    return stats.mapInPandas(solve, schema)


def fit_many(features: DataFrame, configs: Sequence[float], keys: Sequence[str], inputs: Sequence[str], target: str) -> DataFrame:
    """One ridge model per configuration (penalty) and group, all from one pass of statistics."""
    return fit_ridge(features, keys, inputs, target, configs)


def ridge_prediction(coef: Column, features: Sequence[str]) -> Column:
    """``coef[0] + sum_k coef[k] * x_k`` as a generated expression."""
    pred = F.element_at(coef, 1)
    for i, c in enumerate(features):
        pred = pred + F.element_at(coef, i + 2) * F.col(c).cast("double")
    return pred


def score_ridge(rows: DataFrame, models: DataFrame, keys: Sequence[str], features: Sequence[str], target: str) -> DataFrame:
    """Per group and penalty: ``n_test``, ``rmse`` and ``nse`` of the model on ``rows``.

    The models table has one row per group and penalty; adaptive execution
    broadcasts it when it is small, otherwise it is joined by key.
    """
    keys = list(keys)
    scored = rows.join(models.select(*keys, "lambda", "coef"), keys).select(
        *keys, "lambda", F.col(target).cast("double").alias("_y"), ridge_prediction(F.col("coef"), features).alias("_p")
    )
    err2 = (F.col("_p") - F.col("_y")) ** 2
    agg = scored.groupBy(*keys, "lambda").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(err2).alias("_mse"), F.var_pop("_y").alias("_var")
    )
    return agg.select(
        *keys, "lambda", "n_test", F.sqrt("_mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_mse"), F.col("_var"))).alias("nse"),
    )


def fit_ridge_without_own(
    rows: DataFrame, groups: DataFrame, key: str, features: Sequence[str], target: str, penalty: float
) -> DataFrame:
    """``key, n_fit, coef`` for every group of ``groups``: the model of all rows but the group's own.

    Sums over a group are taken from the sums over everything, so ``rows``
    is aggregated once, not once per group. Values are centred on their
    overall means first, which keeps the differences exact enough. ``coef``
    is NULL where no other group has rows.
    """
    names = [*features, target]
    k = len(features)
    centre = rows.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in names]).first()  # one number a column
    means = [float(centre[c] or 0.0) for c in names]
    x = [F.col(c).cast("double") - F.lit(m) for c, m in zip(names, means, strict=True)]
    sums = {"n": F.count(F.lit(1)).cast("double")}
    sums |= {f"s_{i}": F.sum(x[i]) for i in range(k + 1)}
    sums |= {f"p_{i}_{j}": F.sum(x[i] * x[j]) for i in range(k + 1) for j in range(i, k + 1)}
    own = rows.groupBy(key).agg(*[v.alias(c) for c, v in sums.items()])
    whole = own.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"all_{c}") for c in sums])
    others = groups.join(own, key, "left").join(F.broadcast(whole))  # one row
    others = others.select(key, *[(F.col(f"all_{c}") - F.coalesce(c, F.lit(0.0))).alias(c) for c in sums])

    def solve(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        import numpy as np

        for batch in batches:
            out = []
            for rec in batch.to_dict("records"):
                n, coef = round(rec["n"]), None
                if n:
                    s = np.array([rec[f"s_{i}"] for i in range(k + 1)])
                    p = np.array([[rec[f"p_{min(i, j)}_{max(i, j)}"] for j in range(k + 1)] for i in range(k + 1)])
                    p -= np.outer(s, s) / n
                    b = np.linalg.solve(p[:k, :k] + penalty * np.eye(k), p[:k, k])
                    mean = np.array(means) + s / n
                    coef = [float(mean[k] - mean[:k] @ b), *b.tolist()]
                out.append((rec[key], n, coef))
            yield pd.DataFrame(out, columns=[key, "n_fit", "coef"])

    return others.mapInPandas(solve, f"`{key}` {others.schema[key].dataType.simpleString()}, n_fit long, coef array<double>")
