"""Tree descent as a JVM-side column expression.

Two forms.  A single tree of moderate size becomes one nested ``CASE WHEN``
generated as SQL text: Spark compiles it with whole-stage code generation
and a row evaluates only the comparisons on its path.  Larger trees, and sets
of trees scored side by side (each row naming its model), use the array walk
below, whose expression size does not grow with the tree.

A set of trees is flattened into five constant arrays (feature position,
threshold, left child, right child, prediction) with one root offset per
model.  Each row walks from its model's root for a fixed number of steps;
a leaf maps to itself, so rows that reach a leaf early stay there.  The
arrays are literals of the plan, sized by the trees rather than the data,
and the walk runs inside Spark's expression engine with no Python per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dbl(v: float) -> str:
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return repr(float(v)) + "D"


def dbl_sql(v: float) -> str:
    return _dbl(v)


def _int_array(values) -> Column:
    return F.expr("array(" + ",".join(str(int(v)) for v in values) + ")")


def _dbl_array(values) -> Column:
    return F.expr("array(" + ",".join(_dbl(v) for v in values) + ")")


@dataclass
class FlatForest:
    """Trees flattened into global node arrays (see module docstring)."""

    roots: dict[str, int]
    feature_pos: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    prediction: list[float]
    depth_of: list[int]
    max_depth: int
    node_ids: list[int]
    case_template: str | None = None

    def case_sql(self, cols: list[str]) -> str | None:
        """The nested CASE for a single tree, reading the named feature columns."""
        if self.case_template is None:
            return None
        out = self.case_template
        for i, c in enumerate(cols):
            out = out.replace(f"__f{i}__", f"CAST(`{c}` AS DOUBLE)")
        return out

    def _root(self, model_id: Column | None) -> Column:
        """The start node: the only tree's root, or the root of the row's model
        (null for a model not held here, which yields a null prediction)."""
        if model_id is None:
            if len(self.roots) != 1:
                raise ValueError("a model_id column is required for a forest of several trees")
            return F.lit(next(iter(self.roots.values())))
        pairs = []
        for mid, off in self.roots.items():
            pairs += [F.lit(mid), F.lit(off)]
        return F.try_element_at(F.create_map(*pairs), model_id)

    def leaf(self, features: Column, model_id: Column | None = None) -> Column:
        """Global index of the leaf reached by ``features`` (array<double>)."""
        feat, thr = _int_array(self.feature_pos), _dbl_array(self.threshold)
        left, right = _int_array(self.left), _int_array(self.right)
        steps = F.sequence(F.lit(1), F.lit(max(self.max_depth, 1)))

        def step(node: Column, _i: Column) -> Column:
            child = F.when(F.get(features, F.get(feat, node)) <= F.get(thr, node), F.get(left, node)).otherwise(
                F.get(right, node))
            return F.when(F.get(left, node) < 0, node).otherwise(child)

        return F.aggregate(steps, self._root(model_id), step)

    def predict(self, features: Column, model_id: Column | None = None) -> Column:
        return F.get(_dbl_array(self.prediction), self.leaf(features, model_id))

    def leaf_depth(self, leaf: Column) -> Column:
        return F.get(_int_array(self.depth_of), leaf)

    def leaf_node_id(self, leaf: Column) -> Column:
        return F.get(_int_array(self.node_ids), leaf)

    def leaf_prediction(self, leaf: Column) -> Column:
        return F.get(_dbl_array(self.prediction), leaf)
