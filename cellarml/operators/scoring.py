"""Scoring tables with stored tree models.

Every scorer appends one prediction per input row.  A row with any of the 11
measurement features null or NaN gets a null prediction; odd values such as
-1.0 sentinels are scored as they are.  The model is flattened into a
constant-size expression (:mod:`cellarml.functions.descent`), so scoring is
a narrow, shuffle-free projection that pipelines with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.functions.descent import FlatForest
from cellarml.functions.values import all_present
from cellarml.operators.models import CASE_MAX_NODES, TreeModel, flatten, load_model
from cellarml.schema import FEATURES


def feature_array(cols: list[str] = FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def predict_column(forest: FlatForest, model_id: Column | None = None, cols: list[str] = FEATURES,
                   require: list[str] = FEATURES) -> Column:
    """Prediction from the named feature columns, null unless every column in
    ``require`` is present.  A single moderate tree is scored by its nested
    CASE expression, otherwise by the array walk."""
    case = forest.case_sql(cols) if model_id is None else None
    if case is not None:
        return F.when(all_present(require), F.expr(case))
    return F.when(all_present(require), forest.predict(feature_array(cols), model_id))



def model_forest(stored_models: DataFrame, tree_nodes: DataFrame, model_id: str) -> tuple[TreeModel, FlatForest]:
    model = load_model(stored_models, tree_nodes, model_id)
    return model, flatten([model])


def score_measurements(measurements: DataFrame, stored_models: DataFrame, tree_nodes: DataFrame,
                       model_id: str) -> DataFrame:
    """One row per delivered row: sample_id, received_at, quality, prediction."""
    _, forest = model_forest(stored_models, tree_nodes, model_id)
    return measurements.select("sample_id", "received_at", "quality", predict_column(forest).alias("prediction"))



def side_by_side(models: list[TreeModel], cols: list[str] = FEATURES, require: list[str] = FEATURES,
                 budget: int = CASE_MAX_NODES) -> list[Column]:
    """One prediction column per model for a single projection.  The smallest
    trees get compiled CASE expressions while their nodes fit ``budget``; the
    rest walk node arrays, whose generated code is one call however large the
    tree, so the fused stage stays within the JVM's method size."""
    out: dict[str, Column] = {}
    used = 0
    for m in sorted(models, key=lambda m: (len(m.nodes), m.model_id)):
        forest = flatten([m])
        if used + len(m.nodes) <= budget and forest.case_sql(cols) is not None:
            used += len(m.nodes)
            out[m.model_id] = F.when(all_present(require), F.expr(forest.case_sql(cols)))
        else:
            out[m.model_id] = F.when(all_present(require), forest.predict(feature_array(cols)))
    return [out[m.model_id] for m in models]


def pack_by_size(sizes: dict[str, int], budget: int = CASE_MAX_NODES) -> list[list[str]]:
    """Pack models (id -> node count) into groups whose trees together fit the
    CASE budget, largest first; a tree above the budget forms its own group.
    Each group can then be loaded and scored in its own stage with compiled CASE
    expressions: re-reading the feature columns once per group costs far less
    than walking node arrays per row, and no more than one group's nodes are on
    the driver at a time."""
    groups: list[list[str]] = []
    used: list[int] = []
    for mid, n in sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0])):
        for i, u in enumerate(used):
            if u + n <= budget:
                groups[i].append(mid)
                used[i] += n
                break
        else:
            groups.append([mid])
            used.append(n)
    return groups
