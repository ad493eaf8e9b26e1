"""Physical-plan properties the jobs rely on at scale."""

import re

from cellarml.plans import csv_jobs as cj
from cellarml.plans import measurement_jobs as mj
from cellarml.plans import scoring_jobs as sj


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_a_pruned_scan_without_shuffle(spark, sf):
    p = plan(sj.score_measurements(spark, sf))
    assert "Exchange" not in p
    read = re.search(r"FileScan parquet \[([^\]]*)\]", p).group(1)
    assert "lab_note" not in read and "source_file" not in read and "alcohol" in read


def test_curation_drops_superseded_versions_before_the_shuffle(spark, sf):
    p = plan(mj.curate_measurements(spark, sf))
    assert "WindowGroupLimit" in p and "Partial" in p
    assert p.count("Exchange hashpartitioning") == 1


def test_estate_summary_aggregates_partially_before_shuffling(spark, sf):
    p = plan(sj.estate_prediction_summary(spark, sf))
    assert re.search(r"HashAggregate\(keys=\[estate_id#\d+L?\], functions=\[partial_", p)


def test_lab_lines_are_not_shuffled_to_meet_their_header(spark, sf):
    p = plan(cj.csv_line_errors(spark, sf))
    assert "BroadcastHashJoin" in p and "Exchange hashpartitioning(file_name" not in p


def test_scored_lines_parse_each_value_once(spark, sf):
    p = plan(cj._scored_by_name(spark, sf, None)[1])
    assert p.count("try_cast(") == 12  # eleven features and the label
