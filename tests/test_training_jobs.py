import pytest
from pyspark.sql import functions as F

from cellarml.operators import training as TR
from cellarml.operators.runs import current_run_state
from cellarml.operators.run_store import RunStore
from cellarml.plans import training_jobs as tj

# Eight rows whose trees can be worked out by hand: depth 1 splits x <= 2
# (leaves 4.5 and 8), depth 2 then splits each side at z <= 0.5.
GOLDEN = [(1.0, 0.0, 3), (1.0, 0.0, 5), (1.0, 1.0, 5), (1.0, 1.0, 5),
          (3.0, 0.0, 7), (3.0, 0.0, 7), (3.0, 1.0, 8), (3.0, 1.0, 10)]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, "x double, z double, quality int")


@pytest.mark.parametrize("depth,leaves", [(0, [6.25]), (1, [4.5, 8.0]), (2, [4.0, 5.0, 7.0, 9.0])])
def test_golden_trees(golden, depth, leaves):
    model = TR.fit(golden, ["x", "z"], "quality", depth)
    nodes = TR.node_report(TR.node_table(model)).orderBy("node_id").collect()
    assert sorted(n.prediction for n in nodes if n.left_child == -1) == leaves
    if depth >= 1:
        assert nodes[0].feature_index == 0 and nodes[0].threshold == 2.0
    m = TR.evaluate(model, golden).first()
    expected = {0: (2.046338, 0.0, 1.75), 1: (1.060660, 0.731343, 0.875), 2: (0.707107, 0.880597, 0.5)}[depth]
    assert m.rmse == pytest.approx(expected[0], abs=1e-6)
    assert m.mae == pytest.approx(expected[2], abs=1e-9)
    if depth:
        assert m.r2 == pytest.approx(expected[1], abs=1e-6)


def test_value_on_threshold_goes_left(golden, spark):
    model = TR.fit(golden, ["x", "z"], "quality", 2)
    probe = spark.createDataFrame([(2.0, 0.5, 0), (2.0000001, 0.5, 0)], "x double, z double, quality int")
    got = [r.prediction for r in model.transform(probe).collect()]
    assert got == [4.0, 7.0]


def test_depth_31_is_refused(golden):
    with pytest.raises(TR.TrainingError):
        TR.fit(golden, ["x", "z"], "quality", 31)


def test_rows_in_many_partitions_are_fitted_in_few(golden, spark, monkeypatch):
    from pyspark.ml import Pipeline

    seen, whole = [], Pipeline.fit

    def fit(self, rows):
        seen.append(rows.rdd.getNumPartitions())
        return whole(self, rows)

    monkeypatch.setattr(Pipeline, "fit", fit)
    model = TR.fit(golden.repartition(60), ["x", "z"], "quality", 2)
    assert seen == [spark.sparkContext.defaultParallelism]
    assert sorted(n.prediction for n in TR.node_table(model).where("left_child < 0").collect()) == [4.0, 5.0, 7.0, 9.0]


def test_fit_tree_laws(spark, sf):
    nodes = tj.fit_tree(spark, sf, max_depth=4).collect()
    by_id = {n.node_id: n for n in nodes}
    for n in nodes:
        if n.left_child != -1:
            left, right = by_id[n.left_child], by_id[n.right_child]
            assert left.instance_count + right.instance_count == n.instance_count
            assert (left.impurity * left.instance_count + right.impurity * right.instance_count
                    < n.impurity * n.instance_count + 1e-9)
        else:
            assert n.threshold is None


def test_train_and_save(spark, sf, tmp_path):
    r = tj.train_and_save_model(spark, sf, str(tmp_path / "model")).first()
    distinct = spark.read.parquet(f"{sf}/wine_measurements.parquet").select("sample_id").distinct().count()
    assert r.train_rows + r.test_rows + r.skipped_rows == distinct
    assert 0 <= r.mae <= r.rmse
    assert (tmp_path / "model" / "schema.json").exists() and (tmp_path / "model" / "pipeline").exists()


def test_train_and_log_run(spark, sf, tmp_path):
    store = str(tmp_path / "runs")
    r = tj.train_and_log_run(spark, sf, "/Shared/wine/new experiment", store).first()
    assert r.status == "FINISHED" and r.max_depth == "16" and len(r.run_id) == 32
    rs = RunStore(spark, store)
    assert rs.table("experiments").where(F.col("name") == "/Shared/wine/new experiment").count() == 1
    state = current_run_state(rs.table("tracked_runs"), rs.table("run_updates")).first()
    assert state.status == "FINISHED" and state.start_time <= state.end_time
    params = {p.key: p.value for p in rs.table("run_params").collect()}
    assert params == {"maxDepth": "16"}
    metrics = {m.key: m.value for m in rs.table("run_metrics").collect()}
    assert metrics == {"rmse": r.rmse, "r2": r.r2, "mae": r.mae}
    assert {t.key for t in rs.table("run_tags").collect()} == {"mlflowVersion"}


def test_depth_sweep(spark, sf, tmp_path):
    rows = tj.depth_sweep_runs(spark, sf, (1, 3, 31), "/Shared/wine/sweep", str(tmp_path / "runs")).collect()
    ok = [r for r in rows if r.depth != 31]
    assert ok[0].train_rmse >= ok[1].train_rmse
    failed = [r for r in rows if r.depth == 31][0]
    assert failed.rmse is None
    assert len({(r.train_rows, r.test_rows) for r in rows}) == 1


def test_reference_tree_parity(spark, sf):
    checks = {r.check: r.passed for r in tj.reference_tree_parity(spark, sf).collect()}
    assert all(checks.values()), checks


@pytest.mark.parametrize("depth", [5, 16])
def test_saved_model_forms_agree(spark, sf, tmp_path, depth):
    """The saved pipeline, the Spark ML tree copy and the node table give the same prediction per row."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressionModel

    from cellarml.operators import model_store as MS
    from cellarml.operators.models import TreeModel, flatten
    from cellarml.operators.scoring import predict_column
    from cellarml.schema import FEATURES

    path = str(tmp_path / f"model{depth}")
    tj.train_and_save_model(spark, sf, path, max_depth=depth)
    restored = MS.restore(spark, path, str(tmp_path / "unpacked"))
    tm = TreeModel("t", restored.meta["feature_cols"], "quality", depth, 32, restored.schema_json)
    for r in restored.nodes.collect():
        s = r.split
        thr = s.left_categories_or_threshold[0] if s.left_categories_or_threshold else None
        tm.nodes[r.node_id] = (r.prediction, r.left_child, r.right_child, s.feature_index, thr, s.num_categories)
    rows = TR.usable_rows(spark.read.parquet(f"{sf}/wine_measurements.parquet"), FEATURES) \
        .withColumn("rid", F.monotonically_increasing_id())
    pipe = PipelineModel.load(f"file://{path}/pipeline").transform(rows).select("rid", F.col("prediction").alias("a"))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    tree = DecisionTreeRegressionModel.load(f"file://{path}/sparkml").transform(vec).select(
        "rid", F.col("prediction").alias("b"))
    ours = rows.select("rid", predict_column(flatten([tm])).alias("c"))
    joined = pipe.join(tree, "rid").join(ours, "rid")
    bad = joined.where((F.col("a") != F.col("b")) | (F.col("a") != F.col("c"))).count()
    assert joined.count() == rows.count() and bad == 0
