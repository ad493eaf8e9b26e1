from cellarml.operators import thresholds
from cellarml.operators import training as TR
from cellarml.operators.thresholds import cut_points, midway


def test_a_value_that_one_row_has_gets_a_threshold_on_both_sides(spark):
    rows = spark.range(60_000).selectExpr("if(id = 41234, 5.0, if(id % 2 = 0, 1.0, 9.0)) as x", "rand(1) as z",
                                          "if(id = 41234, 1000000, 5) as quality")
    count, (cuts, many) = cut_points(rows, ["x", "z"], 32)
    assert count == 60_000 and cuts == [3.0, 7.0]
    assert len(many) == 31 and all(abs(c - (i + 1) / 32) < 0.01 for i, c in enumerate(many))
    nodes = TR.node_report(TR.node_table(TR.fit(rows, ["x"], "quality", 2))).collect()
    assert {n.threshold for n in nodes if n.feature_index == 0} == {3.0, 7.0}
    assert [n.instance_count for n in nodes if n.prediction == 1_000_000] == [1]


def test_cuts_lie_between_their_values():
    close = [0.1, 0.1 + 2 ** -56, 0.30000000000000004, 0.3000000000000001]
    values = sorted(set(close))
    assert all(a <= c < b for a, c, b in zip(values, midway(values), values[1:]))
    assert midway([-0.0, 0.0, 1.0]) == [0.5] and midway([3.0]) == [] == midway([])


def test_quantiles_of_many_rows_are_joined_from_few_partitions(spark, monkeypatch):
    monkeypatch.setattr(thresholds, "ROWS_OF_MANY_SKETCHES", 1_000)
    context = spark.sparkContext
    context.setJobGroup("many-rows", "cut points")
    try:
        _, (cuts,) = cut_points(spark.range(0, 20_000, 1, 40).selectExpr("id / 20000 AS x"), ["x"], 32)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(cuts) == 31 and all(abs(c - (i + 1) / 32) < 0.001 for i, c in enumerate(cuts))
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("many-rows") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= context.defaultParallelism for s in stages)
