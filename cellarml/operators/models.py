"""Stored tree models: metadata, node tables and the flattened scorer.

A stored model is one row of ``stored_models`` (feature list, label, input
schema, settings) plus its rows in ``tree_nodes``.  Nodes follow Spark ML's
tree layout: a leaf has ``left_child = -1``; a numeric split sends values
``<= split.left_categories_or_threshold[0]`` left.  Models are small,
bounded artifacts (a binary tree of depth <= 30 grown within Spark ML's
memory limits); the node count is checked before any node reaches the
driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.descent import FlatForest, dbl_sql
from cellarml.schema import FEATURES

# Trees up to this many nodes are scored as one nested CASE expression; the
# generated code of larger ones outgrows a JVM method (64 KB).  The same
# budget bounds the CASE nodes of all trees scored side by side in one stage.
CASE_MAX_NODES = 1500

# Sets of trees scored together, up to this many nodes in all, are scored by
# expressions whose node arrays are constants of the plan.  A single tree too
# large for a CASE is shipped once per executor as a broadcast variable instead:
# planning and walking such arrays takes many times longer.
EXPR_MAX_NODES = 65_536

# Upper bound on nodes brought to the driver (and broadcast) for scoring: about
# what Spark ML itself holds in driver memory for a tree of depth 20 or more.
MAX_FOREST_NODES = 5_000_000

MODEL_COLUMNS = ["model_id", "run_id", "uri", "layout", "input_schema_json", "label_col", "feature_cols",
                 "max_depth", "max_bins", "saved_at"]


class ModelRejected(ValueError):
    """The model cannot be scored (for example, it holds a categorical split)."""


@dataclass
class TreeModel:
    model_id: str
    feature_cols: list[str]
    label_col: str
    max_depth: int
    max_bins: int
    input_schema_json: str
    run_id: str | None = None
    uri: str | None = None
    layout: str | None = None
    nodes: dict[int, tuple] = field(default_factory=dict)  # node_id -> (pred, left, right, fidx, thr, ncat)

    @property
    def categorical(self) -> bool:
        return any(n[5] is not None and n[5] != -1 for n in self.nodes.values())

    def schema_fields(self) -> list[tuple[str, str]]:
        obj = json.loads(self.input_schema_json)
        return [(f["name"], f["type"] if isinstance(f["type"], str) else json.dumps(f["type"]))
                for f in obj.get("fields", [])]

    def check_scorable(self) -> None:
        if self.categorical:
            raise ModelRejected(f"model {self.model_id} holds a categorical split; only numeric splits are scored")
        if 0 not in self.nodes:
            raise ModelRejected(f"model {self.model_id} has no root node")


def node_frame(tree_nodes: DataFrame) -> DataFrame:
    """Node rows with copies removed: rows equal in (model_id, node_id) are copies."""
    return tree_nodes.dropDuplicates(["model_id", "node_id"])


def load_models(stored_models: DataFrame, tree_nodes: DataFrame, model_ids: list[str] | None = None
                ) -> dict[str, TreeModel]:
    """Bring the named models (all when ``model_ids`` is None) to the driver."""
    meta = stored_models.select(*MODEL_COLUMNS)
    if model_ids is not None:
        meta = meta.where(F.col("model_id").isin(list(model_ids)))
    models: dict[str, TreeModel] = {}
    for r in meta.collect():
        models[r["model_id"]] = TreeModel(
            model_id=r["model_id"], feature_cols=list(r["feature_cols"]), label_col=r["label_col"],
            max_depth=r["max_depth"], max_bins=r["max_bins"], input_schema_json=r["input_schema_json"],
            run_id=r["run_id"], uri=r["uri"], layout=r["layout"])
    if not models:
        return models
    attach_nodes(models, node_frame(tree_nodes.where(F.col("model_id").isin(list(models)))))
    return models


def attach_nodes(models: dict[str, TreeModel], nodes: DataFrame) -> None:
    """Bring the nodes of the given models to the driver, after a check of their number."""
    nodes = nodes.select("model_id", "node_id", "prediction", "left_child", "right_child",
                         F.col("split.feature_index").alias("fidx"),
                         F.get("split.left_categories_or_threshold", 0).alias("thr"),
                         F.col("split.num_categories").alias("ncat"))
    # Typical trees come back in one small collect; only when they exceed the
    # expression limit are up to MAX_FOREST_NODES + 1 rows fetched as Arrow batches.
    rows = nodes.limit(EXPR_MAX_NODES + 1).collect()
    if len(rows) > EXPR_MAX_NODES:
        frame = nodes.limit(MAX_FOREST_NODES + 1).toPandas()
        if len(frame) > MAX_FOREST_NODES:
            raise ModelRejected(f"more than {MAX_FOREST_NODES} nodes: too many to score")
        rows = list(frame.itertuples(index=False))

    def opt(v, kind):
        return None if v is None or v != v else kind(v)

    for r in rows:
        models[r.model_id].nodes[int(r.node_id)] = (
            float(r.prediction), int(r.left_child), int(r.right_child), opt(r.fidx, int), opt(r.thr, float),
            opt(r.ncat, int))


def load_model(stored_models: DataFrame, tree_nodes: DataFrame, model_id: str) -> TreeModel:
    models = load_models(stored_models, tree_nodes, [model_id])
    if model_id not in models:
        raise ModelRejected(f"unknown model {model_id}")
    return models[model_id]


def scorable(model: TreeModel, feature_space: list[str] = FEATURES) -> bool:
    """Whether the tree can be scored: numeric splits only and a sound structure."""
    try:
        flatten([model], feature_space)
        return True
    except ModelRejected:
        return False


def flatten(models: list[TreeModel], feature_space: list[str] = FEATURES):
    """Flatten scorable trees into one array set, mapping each split's feature
    by name onto its position in ``feature_space``.  A single tree larger than
    CASE_MAX_NODES is returned as a broadcast-variable scorer instead; several
    trees together must fit EXPR_MAX_NODES."""
    total = sum(len(m.nodes) for m in models)
    if total > (min(CASE_MAX_NODES, EXPR_MAX_NODES) if len(models) == 1 else EXPR_MAX_NODES):
        if len(models) != 1:
            raise ModelRejected(f"{total} nodes are too many to score {len(models)} trees in one expression")
        return _broadcast_tree(models[0], feature_space)
    pos_of = {name: i for i, name in enumerate(feature_space)}
    roots: dict[str, int] = {}
    feat, thr, left, right, pred, depth_of, node_ids = [], [], [], [], [], [], []
    deepest = 0
    for m in models:
        m.check_scorable()
        order = sorted(m.nodes)
        offset = len(pred)
        index = {nid: offset + i for i, nid in enumerate(order)}
        roots[m.model_id] = index[0]
        depth = {0: 0}
        stack = [0]
        while stack:
            nid = stack.pop()
            _, lc, rc, _, _, _ = m.nodes[nid]
            if lc is not None and lc >= 0:
                for c in (lc, rc):
                    if c not in m.nodes:
                        raise ModelRejected(f"model {m.model_id}: node {nid} names missing child {c}")
                    if c in depth:
                        raise ModelRejected(f"model {m.model_id}: node {c} is reached twice")
                    depth[c] = depth[nid] + 1
                    stack.append(c)
        for nid in order:
            p, lc, rc, fidx, t, _ = m.nodes[nid]
            leaf = lc is None or lc < 0
            pred.append(float(p))
            node_ids.append(nid)
            depth_of.append(depth.get(nid, -1))
            if leaf:
                feat.append(0)
                thr.append(0.0)
                left.append(-1)
                right.append(-1)
            else:
                name = m.feature_cols[fidx]
                if name not in pos_of:
                    raise ModelRejected(f"model {m.model_id}: feature {name!r} is not an input column")
                feat.append(pos_of[name])
                thr.append(float(t))
                left.append(index[lc])
                right.append(index[rc])
        deepest = max(deepest, max(depth.values()))
    forest = FlatForest(roots, feat, thr, left, right, pred, depth_of, deepest, node_ids)
    if len(models) == 1 and len(models[0].nodes) <= CASE_MAX_NODES:
        forest.case_template = _case_template(models[0], pos_of)
    return forest


def _case_template(m: TreeModel, pos_of: dict[str, int]) -> str:
    """Nested CASE text with ``__f<i>__`` standing for feature position i."""

    def node(nid: int) -> str:
        p, lc, rc, fidx, t, _ = m.nodes[nid]
        if lc is None or lc < 0:
            return dbl_sql(p)
        f = f"__f{pos_of[m.feature_cols[fidx]]}__"
        return f"CASE WHEN {f} <= {dbl_sql(t)} THEN {node(lc)} ELSE {node(rc)} END"

    return node(0)


def _broadcast_tree(m: TreeModel, feature_space: list[str]):
    """The tree as NumPy arrays behind a broadcast variable (see functions.broadcast_tree)."""
    import numpy as np

    from cellarml.functions.broadcast_tree import BroadcastTree

    m.check_scorable()
    pos_of = {name: i for i, name in enumerate(feature_space)}
    order = sorted(m.nodes)
    index = {nid: i for i, nid in enumerate(order)}
    n = len(order)
    left = np.full(n, -1, dtype=np.int64)
    right = np.full(n, -1, dtype=np.int64)
    feat = np.zeros(n, dtype=np.int64)
    thr = np.zeros(n)
    pred = np.zeros(n)
    node_ids = np.array(order, dtype=np.int64)
    depth = np.full(n, -1, dtype=np.int64)
    for nid in order:
        p, lc, rc, fidx, t, _ = m.nodes[nid]
        i = index[nid]
        pred[i] = p
        if lc is not None and lc >= 0:
            if lc not in index or rc not in index:
                raise ModelRejected(f"model {m.model_id}: node {nid} names a missing child")
            name = m.feature_cols[fidx]
            if name not in pos_of:
                raise ModelRejected(f"model {m.model_id}: feature {name!r} is not an input column")
            left[i], right[i], feat[i], thr[i] = index[lc], index[rc], pos_of[name], t
    stack = [(index[0], 0)]
    while stack:
        i, d = stack.pop()
        if depth[i] >= 0:
            raise ModelRejected(f"model {m.model_id}: a node is reached twice")
        depth[i] = d
        if left[i] >= 0:
            stack += [(left[i], d + 1), (right[i], d + 1)]
    arrays = {"root": index[0], "left": left, "right": right, "feat": feat, "thr": thr, "pred": pred,
              "node_ids": node_ids, "depth": depth}
    return BroadcastTree(m.model_id, arrays, len(feature_space), int(depth.max()))