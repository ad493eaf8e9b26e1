"""Regression error measures computed as single-pass aggregates.

rmse = sqrt(mean e^2), r2 = 1 - sum e^2 / sum (y - mean y)^2, mae = mean |e|,
with e = label - prediction.  All three come from one aggregation (the
denominator of r2 is n * var_pop(y)), and degenerate inputs give null rather
than an error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_columns(label: str = "quality", prediction: str = "prediction", scored: Column | None = None,
                   suffix: str = "") -> list[Column]:
    """Aggregate expressions rows / rmse / r2 / mae (names ending in ``suffix``)
    over rows where ``scored`` holds."""
    ok = scored if scored is not None else F.col(prediction).isNotNull()
    y = F.when(ok, F.col(label).cast("double"))
    e = F.when(ok, F.col(label).cast("double") - F.col(prediction))
    n = F.count(e)
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    return [
        n.alias(f"rows{suffix}"),
        F.when(n > 0, F.sqrt(sse / n)).alias(f"rmse{suffix}"),
        F.when((n > 0) & (sst != 0), 1 - sse / sst).alias(f"r2{suffix}"),
        F.when(n > 0, F.avg(F.abs(e))).alias(f"mae{suffix}"),
    ]
