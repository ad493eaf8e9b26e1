"""Pieces of the reference SQL (DuckDB dialect) that state what the jobs return.

These statements run over views named after the tables and serve as
independent checks of the Spark jobs in the tests.
"""

from cellarml.schema import FEATURES

# Current version of every sample: the row with the greatest received_at.
CURRENT_SAMPLES_CTE = """cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY received_at DESC) AS rn_
    FROM wine_measurements) WHERE rn_ = 1)"""

# Keyed 70/30 split: first 8 hex digits of md5('2019:' || key) modulo 10000 below 7000.
TRAIN_SIDE_SQL = ("CASE WHEN CAST('0x' || substr(md5('2019:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT) % 10000 "
                  "< 7000 THEN 'train' ELSE 'test' END")


def present(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))"


def all_present(cols=FEATURES) -> str:
    return " AND ".join(present(c) for c in cols)


def long_union(source: str, extra: str = "", features=FEATURES) -> str:
    parts = [f"SELECT '{f}' AS feature, {f} AS value{', ' + extra if extra else ''} FROM {source}" for f in features]
    return "\n  UNION ALL ".join(parts)


# The most recently saved model that has a root and no categorical split.
DEFAULT_MODEL_SQL = """(SELECT model_id FROM stored_models
  WHERE model_id NOT IN (SELECT model_id FROM tree_nodes WHERE split.num_categories <> -1)
    AND model_id IN (SELECT model_id FROM tree_nodes WHERE node_id = 0)
  ORDER BY saved_at DESC, model_id DESC LIMIT 1)"""


def descent_ctes(source: str, keep: list[str], models_sql: str = f"SELECT {DEFAULT_MODEL_SQL}") -> str:
    """CTEs ending in ``scored`` (keep columns, model_id, prediction, leaf_id, leaf_depth):
    every source row walked down each model in ``models_sql`` by a recursive join.
    A value at or below a node's threshold goes left; rows with a missing
    feature stay at the root with a null prediction."""
    names = ", ".join(f"'{f}'" for f in FEATURES)
    kcols = ", ".join(keep)
    kw = ", ".join(f"w.{k}" for k in keep)
    return f"""nodes_ AS (
  SELECT DISTINCT n.model_id, n.node_id, n.prediction, n.left_child, n.right_child,
         n.split.left_categories_or_threshold[1] AS thr,
         list_position([{names}], s.feature_cols[n.split.feature_index + 1]) AS fpos
  FROM tree_nodes n JOIN stored_models s ON n.model_id = s.model_id
  WHERE n.model_id IN ({models_sql})),
walk_ AS (
  WITH RECURSIVE w_({kcols}{', ' if keep else ''}model_id, fv, ok, node, depth) AS (
    SELECT {kcols}{', ' if keep else ''}mm.model_id, [{', '.join(FEATURES)}], {all_present()}, 0, 0
    FROM {source}, (SELECT DISTINCT model_id FROM nodes_) mm
    UNION ALL
    SELECT {kw}{', ' if keep else ''}w.model_id, w.fv, w.ok,
           CASE WHEN w.fv[n.fpos] <= n.thr THEN n.left_child ELSE n.right_child END, w.depth + 1
    FROM w_ w JOIN nodes_ n ON n.model_id = w.model_id AND n.node_id = w.node
    WHERE w.ok AND n.left_child <> -1)
  SELECT * FROM w_),
scored AS (
  SELECT {kw}{', ' if keep else ''}w.model_id, CASE WHEN w.ok THEN n.prediction END AS prediction,
         CASE WHEN w.ok THEN w.node END AS leaf_id, CASE WHEN w.ok THEN w.depth END AS leaf_depth
  FROM walk_ w JOIN nodes_ n ON n.model_id = w.model_id AND n.node_id = w.node
  WHERE n.left_child = -1 OR NOT w.ok)"""
