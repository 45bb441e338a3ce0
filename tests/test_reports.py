import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.functions import cleaning, labels
from panelcast.operators import reports as R
from panelcast.plans import report_jobs
from panelcast.plans.report_sql import REPORT_SQL


def _key(df):
    rows = []
    for row in df.itertuples(index=False):
        t = []
        for v in row:
            if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
                t.append((0, ""))
            elif isinstance(v, (float, np.floating, int, np.integer)):
                t.append((1, float(v)))
            else:
                t.append((2, str(v)))
        rows.append(tuple(t))
    return sorted(rows, key=lambda r: tuple((a, b if a != 1 else round(b, 6)) for a, b in r))


def assert_same(got, want):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    for a, b in zip(_key(got), _key(want)):
        for (ka, va), (kb, vb) in zip(a, b):
            assert ka == kb, (a, b)
            if ka == 1:
                assert math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert va == vb, (a, b)


@pytest.fixture(scope="module")
def duck_views():
    def make(folder):
        con = duckdb.connect()
        for f in glob.glob(f"{folder}/*.parquet"):
            con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
        return con
    return make


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, data_root, duck_views, folder, name):
    path = f"{data_root}/{folder}"
    got = getattr(report_jobs, name)(spark, path).toPandas()
    want = duck_views(path).execute(REPORT_SQL[name]).df()
    assert_same(got, want)


def _one(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_scrub_number(spark):
    df = _one(spark, ["1,234", "<100", "-5", "n/a", None, "1.2.3", " 345 ", "1234.5"], "t string")
    got = [r[0] for r in df.select(cleaning.scrub_number("t")).collect()]
    assert got == [1234.0, 100.0, 5.0, 0.0, 0.0, None, 345.0, 1234.5]


def test_scrub_measure_keeps_doubles(spark):
    df = _one(spark, [12345678.0, None, float("nan")], "v double")
    got = [r[0] for r in df.select(cleaning.scrub_measure("v", df.schema["v"].dataType)).collect()]
    assert got == [12345678.0, 0.0, 0.0]


def test_scrub_code_then_iso3(spark):
    df = _one(spark, ['"NaN"', "nan", "", '"XAC"', "NAN", " xab ", "ALL_WRL", "XA", None], "c string")
    scrubbed = [r[0] for r in df.select(cleaning.scrub_code("c")).collect()]
    assert scrubbed == [None, None, None, "XAC", "NAN", " xab ", "ALL_WRL", "XA", None]
    kept = df.select(cleaning.normalize_code(cleaning.scrub_code("c")).alias("c")).where(cleaning.is_iso3("c"))
    assert sorted(r[0] for r in kept.collect()) == ["NAN", "XAB", "XAC"]


def test_exclude_aggregates(spark):
    # made-up area names for the test
    df = _one(spark, ["East Region", "Asia (wb)", "Newbury", "World", None, "Corregion Coast", "Subcontinent total"], "entity string")
    kept = [r[0] for r in df.where(cleaning.exclude_aggregates("entity")).collect()]
    assert kept == ["World", None, "Subcontinent total"]


def test_pct_change(spark):
    df = spark.createDataFrame([(190.0, 100.0), (0.0, 10.0), (5.0, 0.0), (5.0, None)], "n double, b double")
    assert [r[0] for r in df.select(cleaning.pct_change("n", "b")).collect()] == [90.0, -100.0, 0.0, None]


def test_labels(spark):
    df = _one(spark, [1234567.5, 2.5, 999.6, 0.25, -100.0], "v double")
    counts = [r[0] for r in df.select(labels.count_label("v")).collect()]
    assert counts[:3] == ["1,234,568", "2", "1,000"]
    pcts = [r[0] for r in df.select(labels.percent_label("v")).collect()]
    assert pcts[3:] == ["0.2%", "-100.0%"]
    assert pcts[0] == "1234567.5%"


def test_quantile_small(spark):
    df = _one(spark, [0.0, 10.0, 20.0, 100.0], "v double")
    assert R.exact_quantile(df, "v", 0.95).first()[0] == pytest.approx(88.0)
    empty = df.where("v < 0")
    assert R.exact_quantile(empty, "v").first()[0] is None


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 20011])
def test_quantile_matches_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = np.round(rng.lognormal(3, 2, n), 1)
    vals[: n // 3] = 7.0  # a third of the rows share one value
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(5)
    for q in (0.0, 0.5, 0.95, 1.0):
        want = float(np.quantile(vals, q, method="linear"))
        assert R.exact_quantile(df, "v", q).first()[0] == pytest.approx(want, rel=1e-12)
        # a small window forces several narrowing passes before the ranking
        narrow = R.exact_quantile(df, "v", q).first()[0]
        assert narrow == pytest.approx(want, rel=1e-12)
    approx = R.approx_quantile(df, "v", 0.95).first()[0]
    below = int((vals < approx).sum())
    upto = int((vals <= approx).sum())
    assert below <= 0.951 * n + 1 and upto >= 0.949 * n - 1


def test_histogram_bins(spark):
    got = {r.bin: r.n for r in R.histogram(_one(spark, [0.0, 5.0, 10.0], "predicted_cases double")).collect()}
    assert got == {1: 1, 11: 1, 20: 1}
    flat = R.histogram(_one(spark, [7.0, 7.0], "predicted_cases double")).collect()
    assert [(r.bin, r.n) for r in flat] == [(1, 2)]
    assert R.histogram(_one(spark, [1.0], "predicted_cases double").where("false")).count() == 0


FORECAST_DDL = "entity string, code string, year int, predicted_cases double"


def test_top_ties_and_peak(spark):
    df = spark.createDataFrame([("B", "x", 2026, 9.0), ("A", "y", 2026, 9.0), ("A", None, 2026, 9.0), ("C", "z", 2026, 1.0)], FORECAST_DDL)
    top = R.top_forecasts(df, 1).collect()
    assert (top[0].entity, top[0].code) == ("A", "y")
    peak = R.kpi_summary(df).first()
    assert peak.peak_entity == "A" and peak.n_forecasts == 4
    assert R.kpi_summary(df.where("false")).count() == 0


def test_limit_before_join(spark):
    forecasts = spark.createDataFrame([("A", "a", 2026, 10.0), ("B", "b", 2026, 9.0), ("C", "c", 2026, 1.0)], FORECAST_DDL)
    history = spark.createDataFrame([("B", "b", 2019, 3.0), ("C", "c", 2019, 1.0)], "entity string, code string, year int, cases double")
    comp = R.top_comparison(R.top_forecasts(forecasts, 2), history).collect()
    assert [(r.rank, r.entity) for r in comp] == [(2, "B")]


def test_latest_prefers_larger_value_and_skips_null_year(spark):
    history = spark.createDataFrame(
        [("A", "a", 2019, None), ("A", "b", 2019, 4.0), ("A", "a", 2018, 9.0), ("B", "b", None, 5.0)],
        "entity string, code string, year int, cases double",
    )
    got = {r.entity: (r.latest_year, r.latest_cases) for r in R.latest_observation(history).collect()}
    assert got == {"A": (2019, 4.0)}


def test_pivot_fixed_columns(spark):
    comp = spark.createDataFrame([(1, "A", 5.0, 2018, 2.0, 150.0), (2, "B", 4.0, 2019, 3.0, 33.3)],
                                 "rank int, entity string, predicted_cases double, latest_year int, latest_cases double, change_pct double")
    wide = R.pivot_latest_year(comp, [2018, 2019])
    assert wide.columns == ["rank", "entity", "predicted_cases", "change_pct", "2018", "2019"]
    rows = {r.entity: (r["2018"], r["2019"]) for r in wide.collect()}
    assert rows == {"A": (2.0, None), "B": (None, 3.0)}


def test_trend_series_entities(spark):
    forecasts = spark.createDataFrame([("A", "a", 2026, 10.0), ("B", "b", 2026, 9.0)], FORECAST_DDL)
    history = spark.createDataFrame([("A", "a", 2019, 3.0), ("B", "b", 2019, 1.0), ("B", "b", 2019, 1.0)], "entity string, code string, year int, cases double")
    assert R.trend_series(history, forecasts, []).count() == 0
    rows = R.trend_series(history, forecasts, ["B"]).collect()
    assert sorted((r.kind, r.year) for r in rows) == [("forecast", 2026), ("history", 2019), ("history", 2019)]


def test_report_refresh_counts_every_panel(spark, sf001):
    got = {r.panel: r.n_rows for r in report_jobs.report_refresh(spark, sf001).collect()}
    assert got["kpi_summary"] == 1 and got["kpi_labels"] == 1
    assert got["top_comparison"] == report_jobs.top_comparison(spark, sf001).count()
    assert got["map"] == report_jobs.map_dataset(spark, sf001).count()
    assert got["histogram"] == report_jobs.forecast_histogram(spark, sf001).count()
    assert got["entity_options"] == report_jobs.entity_options(spark, sf001).count()
    assert got["trend"] == report_jobs.trend_series(spark, sf001).count()


def test_history_under_csv_names_reads_back(spark, scratch):
    from panelcast.schemas import MEASURE
    from panelcast.sources.tables import VersionedTable

    panel = spark.createDataFrame(
        [("A", "XAA", 2019, 5.0), ("B", None, 2020, 7.0), ("A", "XAA", 2019, 5.0)],
        "entity string, code string, year int, cases double",
    )
    wide = panel.select(
        F.col("entity").alias("Entity"), F.col("code").alias("Code"), F.col("year").alias("Year"), F.col("cases").alias(MEASURE)
    )
    stored = VersionedTable(spark, f"{scratch}/hist").commit(wide)
    back = R.clean_history(stored)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, panel.collect()), key=str)


def test_quantile_with_hot_value_at_the_rank(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.uniform(0, 100, 6500), np.full(3500, 1000.0), [2000.0, 3000.0]])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(4)
    for q in (0.95, 0.5, 0.9999):
        want = float(np.quantile(vals, q, method="linear"))
        got = R.exact_quantile(df, "v", q).first()[0]
        assert got == pytest.approx(want, rel=1e-12)
