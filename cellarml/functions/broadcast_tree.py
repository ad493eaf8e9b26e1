"""Scoring a tree too large to live in a query plan.

The node arrays go to executors once, as a broadcast variable whose size is
checked first, and an Arrow UDF walks each batch down the tree with NumPy,
one level at a time for the whole batch.  This is the path for trees
whose arrays would make every task's plan heavy; smaller trees stay in
JVM-side expressions (:mod:`cellarml.functions.descent`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _matrix(fv: pa.Array, width: int) -> np.ndarray:
    """Rows of feature values as a float matrix; a row of the wrong length or a null row is NaN."""
    out = np.full((len(fv), width), np.nan)
    whole = pc.fill_null(pc.equal(pc.list_value_length(fv), width), False)
    values = fv.filter(whole).flatten().to_numpy(zero_copy_only=False)
    out[whole.to_numpy(zero_copy_only=False)] = values.astype(float).reshape(-1, width)
    return out


def _walk(arrays: dict, x: np.ndarray) -> np.ndarray:
    left, right, feat, thr = arrays["left"], arrays["right"], arrays["feat"], arrays["thr"]
    node = np.full(len(x), arrays["root"], dtype=np.int64)
    valid = ~np.isnan(x).any(axis=1) if len(x) else np.zeros(0, dtype=bool)
    rows = np.arange(len(x))
    while True:
        inner = valid & (left[node] >= 0)
        if not inner.any():
            return node
        r, n = rows[inner], node[inner]
        node[inner] = np.where(x[r, feat[n]] <= thr[n], left[n], right[n])


class BroadcastTree:
    """A single tree scored through a broadcast variable (same interface as the
    expression forms: ``predict``, ``leaf``, ``leaf_node_id``, ``leaf_depth``,
    ``leaf_prediction``, ``case_sql``)."""

    def __init__(self, model_id: str, arrays: dict, width: int, max_depth: int):
        spark = SparkSession.getActiveSession()
        self.model_id = model_id
        self.width = width
        self.max_depth = max_depth
        self.roots = {model_id: int(arrays["root"])}
        self._bc = spark.sparkContext.broadcast(arrays)

    def case_sql(self, cols: list[str]) -> None:
        return None

    def leaf(self, features: Column, model_id: Column | None = None) -> Column:
        bc, width = self._bc, self.width

        @F.arrow_udf("int")
        def leaf_of(fv: pa.Array) -> pa.Array:
            x = _matrix(fv, width)
            return pa.array(_walk(bc.value, x), pa.int32(), mask=np.isnan(x).any(axis=1))

        return leaf_of(features)

    def _lookup(self, leaf: Column, name: str, kind: str) -> Column:
        bc = self._bc

        @F.arrow_udf(kind)
        def look(pos: pa.Array) -> pa.Array:
            found = bc.value[name][pc.fill_null(pos, 0).to_numpy()]
            return pa.array(found, pa.float64() if kind == "double" else pa.int32(),
                            mask=pos.is_null().to_numpy(zero_copy_only=False))

        return look(leaf)

    def predict(self, features: Column, model_id: Column | None = None) -> Column:
        leaf = self.leaf(features)
        if model_id is not None:
            leaf = F.when(model_id == F.lit(self.model_id), leaf)
        return self._lookup(leaf, "pred", "double")

    def leaf_node_id(self, leaf: Column) -> Column:
        return self._lookup(leaf, "node_ids", "int")

    def leaf_depth(self, leaf: Column) -> Column:
        return self._lookup(leaf, "depth", "int")

    def leaf_prediction(self, leaf: Column) -> Column:
        return self._lookup(leaf, "pred", "double")
