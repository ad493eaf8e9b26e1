import datetime as dt

import duckdb
import pytest
from cellarml.plans import retraining_jobs as RJ
from cellarml.plans.common import tables
from cellarml.schema import FEATURES


def test_backtest_uses_only_what_was_known(spark, sf):
    found = {r.quarter: r for r in RJ.backtest_by_quarter(spark, sf, max_depth=2).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW m AS SELECT * FROM '{sf}/wine_measurements.parquet'")
    fine = "quality IS NOT NULL AND " + " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)
    latest = "QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY received_at DESC) = 1"
    assert found
    for quarter, r in found.items():
        known = con.execute(f"""SELECT count(*), avg(quality) FROM (SELECT * FROM m WHERE measured_at < ? AND received_at < ?
                                {latest}) WHERE {fine}""", [quarter, quarter]).fetchone()
        tested = con.execute(f"""SELECT count(*), sqrt(avg((quality - ?) ** 2)) FROM (SELECT * FROM m {latest})
                                 WHERE {fine} AND date_trunc('quarter', measured_at) = ?""", [known[1], quarter]).fetchone()
        assert (r.train_rows, r.test_rows) == (known[0], tested[0]) and r.baseline_rmse == pytest.approx(tested[1])
        assert 0 <= r.mae <= r.rmse
    assert dt.date(2025, 1, 1) not in found
