import duckdb
from pyspark.sql import functions as F

from cellarml.plans import measurement_jobs as mj
from tests.compare import assert_same


def test_upsert_is_idempotent_and_equals_curation(spark, sf, tmp_path):
    target = str(tmp_path / "curated")
    rows = spark.read.parquet(f"{sf}/wine_measurements.parquet").withColumn("day", F.to_date("received_at"))
    from cellarml.operators.upsert import CuratedTable
    table = CuratedTable(spark, target, compact_every=3)
    days = sorted(r[0] for r in rows.select("day").distinct().collect())
    cuts = [days[len(days) * k // 5] for k in range(1, 5)]
    # later days first, then earlier ones, with a compaction after the third merge
    for lo, hi in ((cuts[3], None), (cuts[1], cuts[3]), (None, cuts[0]), (cuts[0], cuts[1])):
        part = rows
        if lo is not None:
            part = part.where(F.col("day") > lo)
        if hi is not None:
            part = part.where(F.col("day") <= hi)
        table.merge(part)
    assert table.merge(rows) == 0                   # a rerun adds nothing
    kinds = [r.kind for r in table.log().select("version", "kind").distinct().orderBy("version").collect()]
    assert "base" in kinds and kinds[-1] == "delta"
    assert_same(table.read(), sf, mj.CURATE_MEASUREMENTS_SQL)
    out = mj.upsert_measurements(spark, sf, str(tmp_path / "curated2"), days_per_merge=200)
    assert_same(out, sf, mj.UPSERT_MEASUREMENTS_SQL)
