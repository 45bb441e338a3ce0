from pyspark.sql import functions as F

from panelcast.plans import log_jobs
from panelcast.schemas import FORECAST_SCHEMA, OBSERVATION_KEY
from panelcast.sources import tables
from panelcast.sources.tables import VersionedTable

DDL = "entity string, code string, year int, predicted_cases double"


def test_upsert_replaces_null_code_key(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", schema=FORECAST_SCHEMA, key=OBSERVATION_KEY)
    log_jobs.upsert_forecasts(table, spark.createDataFrame([("A", None, 2026, 1.0)], DDL))
    out = log_jobs.upsert_forecasts(table, spark.createDataFrame([("A", None, 2026, 2.0)], DDL))
    assert [tuple(r) for r in out.collect()] == [("A", None, 2026, 2.0)]
    assert table.versions() == [1, 2]


def test_upsert_keeps_other_keys_and_is_idempotent(spark, scratch):
    seed = f"{scratch}/seed"
    spark.createDataFrame(
        [("A", '"NaN"', 2026, 5.0), ("A", "X", 2025, 1.0), ("B", "Y", 2026, 3.0)], DDL
    ).write.parquet(seed)
    table = VersionedTable(spark, f"{scratch}/t", seed=seed, schema=FORECAST_SCHEMA, key=OBSERVATION_KEY)
    new = spark.createDataFrame([("A", None, 2026, 7.0), ("B", "Y", 2026, 4.0)], DDL)
    first = sorted((tuple(r) for r in log_jobs.upsert_forecasts(table, new).collect()), key=str)
    second = sorted((tuple(r) for r in log_jobs.upsert_forecasts(table, new).collect()), key=str)
    assert first == second == sorted([("A", "\"NaN\"", 2026, 5.0), ("A", "X", 2025, 1.0), ("A", None, 2026, 7.0), ("B", "Y", 2026, 4.0)], key=str)
    # the seed is never rewritten
    assert spark.read.parquet(seed).count() == 3


def test_incomplete_version_is_invisible(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", schema=FORECAST_SCHEMA, key=OBSERVATION_KEY)
    table.commit(spark.createDataFrame([("A", "X", 2026, 1.0)], DDL))
    # a version folder without a commit record, as a crashed job leaves it
    spark.createDataFrame([("Z", "Z", 2026, 9.0)], DDL).write.parquet(f"{scratch}/t/v000000000002-lost")
    assert table.versions() == [1]
    assert [r.entity for r in table.read().collect()] == ["A"]


def test_replayed_batch_changes_nothing(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", schema=FORECAST_SCHEMA, key=OBSERVATION_KEY)
    new = spark.createDataFrame([("A", "X", 2026, 1.0)], DDL)
    log_jobs.upsert_forecasts(table, new)  # another job's version does not count as the batch
    again = spark.createDataFrame([("B", "X", 2026, 2.0)], DDL)
    a = sorted(tuple(r) for r in log_jobs.upsert_forecasts(table, again, writer="stream", batch=0).collect())
    b = sorted(tuple(r) for r in log_jobs.upsert_forecasts(table, again, writer="stream", batch=0).collect())
    assert a == b == [("A", "X", 2026, 1.0), ("B", "X", 2026, 2.0)]
    assert table.versions() == [1, 2]


def test_deltas_are_compacted(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = VersionedTable(spark, f"{scratch}/t", schema=FORECAST_SCHEMA, key=OBSERVATION_KEY)
    for i in range(4):
        table.upsert(spark.createDataFrame([("A", None, 2026, float(i)), (f"B{i}", "X", 2026, 1.0)], DDL))
    assert [r.is_delta for r in table.commits().orderBy("version").collect()] == [True, True, True, False, True]
    rows = {r.entity: r.predicted_cases for r in table.read().collect()}
    assert rows == {"A": 3.0, "B0": 1.0, "B1": 1.0, "B2": 1.0, "B3": 1.0}


def test_forecast_upsert_job(spark, sf001, scratch):
    merged = log_jobs.forecast_upsert(spark, sf001, scratch)
    new = log_jobs.log_forecast(spark, sf001, f"{scratch}/other")
    stored = spark.read.parquet(f"{sf001}/forecast_store.parquet")
    keys = ["entity", "code", "year"]
    kept = stored.alias("s").join(new.alias("n"), [F.col(f"s.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys], "left_anti")
    assert merged.count() == kept.count() + new.count()
    assert merged.select(*keys).distinct().count() == merged.count()
    assert merged.where(F.col("predicted_cases") < 0).count() == 0


def test_forecast_versions_prune_by_year(spark, sf001, scratch):
    import contextlib
    import io

    from panelcast.plans.common import forecast_table

    table = forecast_table(spark, f"{scratch}/f", f"{sf001}/forecast_store.parquet")
    log_jobs.upsert_forecasts(table, spark.createDataFrame([("A", "X", 2026, 1.0)], DDL))
    scan = table.read().where(F.col("year") == 2026)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        scan.explain()
    assert "PartitionFilters: [isnotnull(year" in buf.getvalue()
    assert scan.columns == ["entity", "code", "year", "predicted_cases"]
    stored = spark.read.parquet(f"{sf001}/forecast_store.parquet")
    assert table.read().count() == stored.count() + 1 - stored.where("entity = 'A' AND code = 'X' AND year = 2026").count()


def test_null_safe_full_join_keys(spark):
    from panelcast.operators.keys import join_on_keys

    left = spark.createDataFrame([("A", None, 1.0), ("B", "x", 2.0)], "entity string, code string, a double")
    right = spark.createDataFrame([("A", None, 3.0), ("C", None, 4.0)], "entity string, code string, b double")
    rows = sorted((tuple(r) for r in join_on_keys(left, right, ["entity", "code"], "full").collect()), key=str)
    assert rows == sorted([("A", None, 1.0, 3.0), ("B", "x", 2.0, None), ("C", None, None, 4.0)], key=str)
    anti = join_on_keys(left, right, ["entity", "code"], "left_anti").collect()
    assert [(r.entity, r.code) for r in anti] == [("B", "x")]
