"""Principal components of a few numeric columns.

The covariance matrix is one aggregation over the cluster (sums of products); only that small matrix reaches
the driver, where its eigenvectors are found. Rows are then projected with plain column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_components(df: DataFrame, cols: list[str], k: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, the top ``k`` components (rows, each signed so its largest-magnitude loading is positive) and the
    share of variance of each component."""
    d = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(v).alias(f"s{i}") for i, v in enumerate(x)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    n = row["n"]
    mean = np.array([row[f"s{i}"] / n for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order].T
    for r in range(d):
        if vectors[r][np.argmax(np.abs(vectors[r]))] < 0:
            vectors[r] = -vectors[r]
    total = values.sum()
    return mean, vectors[:k], (values[:k] / total if total > 0 else np.zeros(k))


def project(df: DataFrame, cols: list[str], mean: np.ndarray, components: np.ndarray, explained: np.ndarray,
            prefix: str = "pc") -> DataFrame:
    """Add ``pc1..pck`` (projections of the centred row) and ``explained1..k``."""
    out = []
    for r, comp in enumerate(components):
        expr = sum((F.col(c).cast("double") - F.lit(float(m))) * F.lit(float(w)) for c, m, w in zip(cols, mean, comp))
        out.append(expr.alias(f"{prefix}{r + 1}"))
    out += [F.lit(float(e)).alias(f"explained{r + 1}") for r, e in enumerate(explained)]
    return df.select("*", *out)
