import datetime as dt

import pytest

from cellarml.plans import run_jobs as rj
from tests.compare import assert_same, duck

CASES = [
    (rj.current_run_state, rj.CURRENT_RUN_STATE_SQL),
    (rj.run_list, rj.RUN_LIST_SQL),
    (rj.run_latest, rj.RUN_LATEST_SQL),
    (rj.run_latest_finished, rj.RUN_LATEST_FINISHED_SQL),
    (rj.metric_latest_values, rj.METRIC_LATEST_VALUES_SQL),
    (rj.run_comparison, rj.RUN_COMPARISON_SQL),
    (rj.best_run_per_experiment, rj.BEST_RUN_PER_EXPERIMENT_SQL),
    (rj.experiment_summary, rj.EXPERIMENT_SUMMARY_SQL),
    (rj.model_lineage, rj.MODEL_LINEAGE_SQL),
    (rj.stale_running_runs, rj.STALE_RUNNING_RUNS_SQL),
    (rj.run_integrity_check, rj.RUN_INTEGRITY_CHECK_SQL),
    (rj.metrics_by_max_depth, rj.METRICS_BY_MAX_DEPTH_SQL),
    (rj.request_volume_daily, rj.REQUEST_VOLUME_DAILY_SQL),
    (rj.run_metric_history, rj.RUN_METRIC_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("name", ["/Shared/wine/dt-scala", "/Shared/wine/DT-Scala", "/Shared/wine/dt-scala ",
                                  "/Shared/wine/vinho ñ/teste", "/Shared/wine/empty", "no such experiment"])
def test_run_list_names_match_exactly(spark, sf, name):
    quoted = "'" + name.replace("'", "''") + "'"
    assert_same(rj.run_list(spark, sf, name), sf, rj.run_list_sql(quoted))


def test_purge_deletes_once_and_only_that_experiment(spark, sf, tmp_path):
    store = str(tmp_path / "store")
    name = "/Shared/wine/dt-scala"
    before = {r.run_id for r in rj.run_list(spark, sf, name).collect()}
    other_before = rj.run_list(spark, sf, "/Shared/wine/dt-python").count()
    when = dt.datetime(2030, 1, 1)
    purged = rj.run_purge(spark, sf, name, when, store).collect()
    assert {r.run_id for r in purged} == before and before
    assert all(r.deleted_at == when for r in purged)
    assert rj.run_purge(spark, sf, name, when, store).count() == 0
    assert rj.run_purge(spark, sf, "unknown experiment", when, store).count() == 0
    t = rj.tables(spark, sf)
    state = rj.run_state(t, rj.read_store_updates(spark, store))
    from cellarml.operators.runs import runs_of_experiment
    assert runs_of_experiment(state, t.experiments, name).count() == 0
    assert runs_of_experiment(state, t.experiments, "/Shared/wine/dt-python").count() == other_before


def test_duck_run_state_has_every_run(sf):
    con = duck(sf)
    n = con.execute(f"WITH {rj.RUN_STATE_CTE} SELECT count(*) FROM state").fetchall()[0][0]
    assert n == con.execute("SELECT count(*) FROM tracked_runs").fetchall()[0][0]
