"""A tree scorer that needs no Spark: a zip holding the nodes as JSON.

The bundle is what a serving process loads.  ``PortableTree.predict`` walks a
whole batch one level at a time with NumPy; inside Spark it runs per Arrow
batch through ``mapInPandas`` (see :func:`score_batches`).
"""

from __future__ import annotations

import io
import json
import zipfile

import numpy as np


class PortableTree:
    def __init__(self, doc: dict):
        self.model_id = doc["model_id"]
        self.feature_cols = list(doc["feature_cols"])
        self.label_col = doc.get("label_col")
        nodes = doc["nodes"]
        index = {n["node_id"]: i for i, n in enumerate(nodes)}
        if 0 not in index:
            raise ValueError("bundle has no root node")
        self.root = index[0]
        self.left = np.array([index[n["left_child"]] if n["left_child"] >= 0 else -1 for n in nodes], dtype=np.int64)
        self.right = np.array([index[n["right_child"]] if n["right_child"] >= 0 else -1 for n in nodes], dtype=np.int64)
        self.feature = np.array([max(n["feature_index"], 0) for n in nodes], dtype=np.int64)
        self.threshold = np.array([n["threshold"] if n["threshold"] is not None else 0.0 for n in nodes])
        self.prediction = np.array([n["prediction"] for n in nodes])
        if any(n.get("num_categories", -1) != -1 for n in nodes):
            raise ValueError("bundle holds a categorical split")

    @classmethod
    def from_bytes(cls, data: bytes) -> "PortableTree":
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            return cls(json.loads(zf.read("bundle.json")))

    @classmethod
    def load(cls, path: str) -> "PortableTree":
        with open(path, "rb") as fh:
            return cls.from_bytes(fh.read())

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predictions for rows of ``x`` (columns in feature_cols order); NaN where a feature is missing."""
        x = np.asarray(x, dtype=float)
        node = np.full(len(x), self.root, dtype=np.int64)
        active = ~np.isnan(x).any(axis=1) if len(x) else np.zeros(0, dtype=bool)
        rows = np.arange(len(x))
        while True:
            inner = active & (self.left[node] >= 0)
            if not inner.any():
                break
            r = rows[inner]
            n = node[inner]
            go_left = x[r, self.feature[n]] <= self.threshold[n]
            node[inner] = np.where(go_left, self.left[n], self.right[n])
        out = self.prediction[node]
        out[~active] = np.nan
        return out


def bundle_bytes(doc: dict, schema_json: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("bundle.json", json.dumps(doc))
        zf.writestr("schema.json", schema_json)
    return buf.getvalue()


def score_batches(data: bytes, feature_cols: list[str], out_col: str = "prediction"):
    """A ``mapInPandas`` function scoring each Arrow batch with the bundle."""

    def run(batches):
        tree = PortableTree.from_bytes(data)
        for pdf in batches:
            x = pdf[feature_cols].astype(float).to_numpy()
            pred = tree.predict(x)
            pdf = pdf.drop(columns=feature_cols)
            pdf[out_col] = pred
            yield pdf

    return run
