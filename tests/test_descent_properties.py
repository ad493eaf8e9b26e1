"""Generated trees and rows: every scorer form agrees with a plain descent."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarml.functions.portable import PortableTree
from cellarml.operators.models import TreeModel, flatten
from cellarml.operators.scoring import feature_array

NAMES = ["a", "b", "c"]
THRESHOLDS = [-1.0, 0.0, 0.5, 2.0, 99.9]


@st.composite
def trees(draw):
    """A random binary tree with preorder ids relabelled by a random permutation."""
    nodes = []

    def grow(depth):
        nid = len(nodes)
        nodes.append(None)
        if depth == 0 or draw(st.booleans()):
            nodes[nid] = [draw(st.floats(-5, 5, allow_nan=False)), -1, -1, None, None]
            return nid
        f, t = draw(st.integers(0, 2)), draw(st.sampled_from(THRESHOLDS))
        left = grow(depth - 1)
        right = grow(depth - 1)
        nodes[nid] = [draw(st.floats(-5, 5, allow_nan=False)), left, right, f, t]
        return nid

    grow(draw(st.integers(0, 5)))
    perm = [0] + draw(st.permutations(list(range(1, len(nodes)))))
    relabel = {old: new * 3 + 7 if old else 0 for old, new in enumerate(perm)}
    return {relabel[i]: (p, relabel[l] if l >= 0 else -1, relabel[r] if r >= 0 else -1, f, t, -1)
            for i, (p, l, r, f, t) in enumerate(nodes)}


values = st.one_of(st.sampled_from(THRESHOLDS + [float("nan")]), st.floats(-3, 100, allow_nan=False), st.none())
rows = st.lists(st.tuples(values, values, values), min_size=1, max_size=12)


def plain(nodes, row):
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in row):
        return None
    n = 0
    while nodes[n][1] != -1:
        n = nodes[n][1] if row[nodes[n][3]] <= nodes[n][4] else nodes[n][2]
    return nodes[n][0]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(nodes=trees(), data=rows)
def test_all_forms_agree(spark, nodes, data):
    model = TreeModel("m", NAMES, "y", 5, 32, "{}")
    model.nodes = nodes
    forest = flatten([model], NAMES)
    df = spark.createDataFrame(data, "a double, b double, c double")
    present = F.lit(True)
    for c in NAMES:
        present = present & F.col(c).isNotNull() & ~F.isnan(c)
    out = df.select(*NAMES, F.when(present, F.expr(forest.case_sql(NAMES))).alias("case"),
                    F.when(present, forest.predict(feature_array(NAMES))).alias("walk")).collect()
    doc = {"model_id": "m", "feature_cols": NAMES, "nodes": [
        {"node_id": k, "prediction": v[0], "left_child": v[1], "right_child": v[2],
         "feature_index": v[3] if v[3] is not None else -1, "threshold": v[4]} for k, v in nodes.items()]}
    portable = PortableTree(doc).predict(np.array([[np.nan if v is None else v for v in r] for r in data]))
    for r, p in zip(out, portable):
        want = plain(nodes, (r.a, r.b, r.c))
        assert r.case == want and r.walk == want
        assert (want is None and np.isnan(p)) or p == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(-2**63, 2**63 - 1), min_size=1, max_size=30, unique=True))
def test_keyed_split_matches_md5(spark, keys):
    import hashlib

    from cellarml.operators.split import split_side

    df = spark.createDataFrame([(k,) for k in keys], "sample_id bigint")
    got = {r.sample_id: r.side for r in df.select("sample_id", split_side(F.col("sample_id")).alias("side")).collect()}
    for k in keys:
        bucket = int(hashlib.md5(f"2019:{k}".encode()).hexdigest()[:8], 16) % 10000
        assert got[k] == ("train" if bucket < 7000 else "test")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(st.one_of(st.floats(-1e9, 1e9, allow_nan=False),
                             st.sampled_from([5.0625, -5.0625, 7.0, 0.0005, -0.0005, 2.675])),
                   min_size=1, max_size=20))
def test_three_decimal_text_rounds_halves_away_from_zero(spark, xs):
    from decimal import ROUND_HALF_UP, Decimal

    from cellarml.functions.values import fixed_decimals

    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.t for r in df.select(fixed_decimals(F.col("x")).alias("t")).collect()]
    for x, t in zip(xs, got):
        want = Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
        assert Decimal(t) == want and len(t.split(".")[1]) == 3
