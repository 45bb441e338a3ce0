import contextlib
import io
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.operators import forecast as fc
from panelcast.operators import yearly
from panelcast.plans import log_jobs
from panelcast.session import DECODE_TASKS_CONF
from tests import brute

FULL = fc.TrendSpec(train_fraction=1.0)
SCHEMA = "entity string, code string, year int, cases double"


def _panel(spark, series):
    rows = [(e, c, y, v) for (e, c), obs in series.items() for y, v in obs]
    return spark.createDataFrame(rows, SCHEMA)


RISING = [(2017, 100.0), (2018, 110.0), (2019, 120.0)]


def test_edge_cases_full_fit(spark):
    series = {
        ("rising", "R"): RISING,
        ("noisy", "N"): [(2016, 10.0), (2017, 14.0), (2018, 13.0), (2019, 21.0)],
        ("falling", "F"): [(2017, 30.0), (2018, 20.0), (2019, 10.0)],
        ("one_row", "O"): [(2019, 5.0)],
        ("one_year", "Y"): [(2019, 5.0), (2019, 7.0)],
        ("one_label", "L"): [(2018, None), (2019, 5.0)],
        ("no_labels", "E"): [(2018, None), (2019, None)],
        ("null_year", "U"): [(None, 9.0), (2018, 1.0), (2019, 2.0)],
        ("null_code", None): RISING,
        ("dupes", "D"): RISING + RISING,
        ("nan_measure", "M"): RISING + [(2020, float("nan"))],
    }
    obs = _panel(spark, series)
    stats = {(r.entity, r.code): r for r in fc.series_stats(obs, FULL).collect()}
    preds = {(r.entity, r.code): r.predicted_cases for r in fc.forecast(obs, FULL).collect()}
    assert preds[("rising", "R")] == pytest.approx(190.0)
    assert stats[("noisy", "N")].slope == pytest.approx(3.2)
    assert stats[("noisy", "N")].intercept == pytest.approx(-6441.5)
    assert preds[("noisy", "N")] == pytest.approx(41.7)
    assert preds[("falling", "F")] == 0.0
    assert ("one_row", "O") not in preds and stats[("one_row", "O")].status == "too_few_rows"
    assert stats[("one_year", "Y")].slope == 0.0 and preds[("one_year", "Y")] == pytest.approx(6.0)
    assert preds[("one_label", "L")] == pytest.approx(5.0)
    assert ("no_labels", "E") not in preds and stats[("no_labels", "E")].status == "empty_train"
    assert preds[("null_year", "U")] == pytest.approx(9.0)
    assert preds[("null_code", None)] == pytest.approx(190.0)
    assert stats[("dupes", "D")].n_train == 6 and preds[("dupes", "D")] == pytest.approx(190.0)
    # a NaN measure is missing: the row counts for the gate but not the fit
    assert stats[("nan_measure", "M")].n_rows == 4 and stats[("nan_measure", "M")].n_labelled == 3
    assert preds[("nan_measure", "M")] == pytest.approx(190.0)


def test_metrics_cases(spark):
    # training rows lie on a line through 3 and 4 at the two held-out years; the values there are 1 and 2
    held = [y for y in range(1990, 2026) if not brute.is_train(("a", "x"), y)][:2]
    line = [("a", "x", y, 3 + (y - held[0]) / (held[1] - held[0])) for y in range(1990, 2026) if brute.is_train(("a", "x"), y)]
    rows = line + [("a", "x", held[0], 1.0), ("a", "x", held[1], 2.0)]
    one = next(y for y in range(1990, 2026) if not brute.is_train(("b", "x"), y))
    trained = [y for y in range(1990, 2026) if brute.is_train(("b", "x"), y)]
    rows += [("b", "x", y, 3.0) for y in trained] + [("b", "x", one, 2.0)]
    rows += [("c", "x", y, 1.0) for y in range(1990, 2026) if brute.is_train(("c", "x"), y)] + [("d", "x", 2000, 1.0)]
    obs = spark.createDataFrame(rows, "entity string, code string, year int, cases double")
    got = {r.entity: r for r in yearly.holdout_metrics(obs, fc.TrendSpec()).collect()}
    assert got["a"].rmse == pytest.approx(2.0) and got["a"].r2 == pytest.approx(-15.0)
    assert got["b"].rmse == pytest.approx(1.0) and got["b"].r2 is None
    assert got["c"].n_test == 0 and got["c"].rmse is None and got["c"].r2 is None
    assert got.keys() == {"a", "b", "c"}


def test_split_ignores_partitioning(spark, sf001):
    obs = log_jobs.log_observations(spark, f"{sf001}/case_messages.parquet")
    spec = fc.TrendSpec()
    one = fc.assign_split(obs.coalesce(1), spec).select("partition", "offset", "is_train")
    many = fc.assign_split(obs.repartition(8, "year"), spec).select("partition", "offset", F.col("is_train").alias("t2"))
    joined = one.join(many, ["partition", "offset"])
    assert joined.count() == one.count()
    assert joined.where(F.col("is_train") != F.col("t2")).count() == 0


def _log_rows(path):
    raw = pq.read_table(f"{path}/case_messages.parquet", columns=["value"]).to_pylist()
    rows = []
    for rec in raw:
        d = brute.decode(rec["value"])
        if d is None or d[0] is None:
            continue
        rows.append(((d[0], d[1]), d[2], d[3]))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fraction", [0.8, 1.0])
def test_log_forecast_matches_python(spark, data_root, folder, fraction):
    path = f"{data_root}/{folder}"
    want = brute.fit(_log_rows(path), fraction=fraction)
    job = log_jobs.forecast_full_fit if fraction == 1.0 else log_jobs.forecasts_of_log
    got = job(spark, path) if fraction == 1.0 else job(spark, path, log_jobs.LOG_SPEC)
    got = {(r.entity, r.code): r.predicted_cases for r in got.collect()}
    expected = {k: v[6] for k, v in want.items() if v[0] == "ok"}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-6), k


def test_audit_matches_python(spark, sf001):
    want = brute.fit(_log_rows(sf001))
    got = {(r.entity, r.code): r for r in log_jobs.series_audit(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k].status, got[k].n_rows, got[k].n_train) == (v[0], v[1], v[2])
    ok = {k for k, r in got.items() if r.status == "ok"}
    assert ok == {(r.entity, r.code) for r in log_jobs.log_forecast(spark, sf001).collect()}


def test_horizons_share_one_fit(spark, sf001):
    h = log_jobs.forecast_horizons(spark, sf001, years=[2026, 2030, 2030])
    assert sorted({r.year for r in h.select("year").distinct().collect()}) == [2026, 2030]
    base = {(r.entity, r.code): r.predicted_cases for r in log_jobs.log_forecast(spark, sf001).collect()}
    y26 = {(r.entity, r.code): r.predicted_cases for r in h.where("year = 2026").collect()}
    assert base.keys() == y26.keys()
    assert all(math.isclose(base[k], y26[k], rel_tol=1e-12, abs_tol=1e-9) for k in base)


def test_holdout_against_mllib(spark, sf001):
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    spec = fc.TrendSpec()
    obs = log_jobs.log_observations(spark, f"{sf001}/case_messages.parquet")
    split = fc.assign_split(obs, spec)
    models = {(r.entity, r.code): r for r in fc.fit_trends(obs, spec).collect()}
    metrics = {(r.entity, r.code): r for r in yearly.holdout_metrics(obs, spec).collect()}
    checked = 0
    for key in [("World", "XWLD")] + sorted(k for k in models if k[1] and k[1].startswith("X") and len(k[1]) == 3)[:3]:
        rows = split.where((F.col("entity") == key[0]) & F.col("code").eqNullSafe(key[1]))
        train = VectorAssembler(inputCols=["x"], outputCol="features").transform(
            rows.where("is_train").withColumn("x", F.col("year").cast("double")))
        if train.select(F.countDistinct("year")).first()[0] < 2:
            continue
        model = LinearRegression(featuresCol="features", labelCol="cases", regParam=0.0).fit(train)
        assert model.coefficients[0] == pytest.approx(models[key].slope, rel=1e-6)
        assert model.intercept == pytest.approx(models[key].intercept, rel=1e-6)
        test = VectorAssembler(inputCols=["x"], outputCol="features").transform(
            rows.where("not is_train").withColumn("x", F.col("year").cast("double")))
        if test.count() >= 2:
            pred = model.transform(test)
            rmse = RegressionEvaluator(labelCol="cases", predictionCol="prediction").evaluate(pred)
            assert rmse == pytest.approx(metrics[key].rmse, rel=1e-6)
        checked += 1
    assert checked >= 1


def _plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_forecast_plan_is_one_exchange(spark, sf001, scratch):
    # a log in many files is decoded where it is read: one shuffle, on the series key
    log = spark.read.parquet(f"{sf001}/case_messages.parquet")
    log.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(f"{scratch}/case_messages.parquet")
    plan = _plan_text(log_jobs.forecast_full_fit(spark, scratch))
    assert plan.count("Exchange") == 1
    assert plan.count("Exchange hashpartitioning(entity") == 1
    # with a number of decoding tasks set, records are spread first, on the record id
    spark.conf.set(DECODE_TASKS_CONF, "8")
    try:
        small = _plan_text(log_jobs.forecast_full_fit(spark, sf001))
    finally:
        spark.conf.unset(DECODE_TASKS_CONF)
    assert small.count("Exchange hashpartitioning(partition") == 1
    assert small.count("Exchange hashpartitioning(entity") == 1
    assert "partial_avg" in plan or "partial_" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_scorecard_agrees_with_parts(spark, sf001):
    card = {(r.entity, r.code): r for r in log_jobs.series_scorecard(spark, sf001).collect()}
    audit = {(r.entity, r.code): r for r in log_jobs.series_audit(spark, sf001).collect()}
    models = {(r.entity, r.code): r for r in log_jobs.series_models(spark, sf001).collect()}
    metrics = {(r.entity, r.code): r for r in log_jobs.holdout_metrics(spark, sf001).collect()}
    split_preds = {(r.entity, r.code): r.predicted_cases for r in log_jobs.forecasts_of_log(spark, sf001, log_jobs.LOG_SPEC).collect()}
    assert card.keys() == audit.keys()
    assert models.keys() == metrics.keys() == split_preds.keys()
    for k, r in card.items():
        assert (r.status, r.n_rows, r.n_train) == (audit[k].status, audit[k].n_rows, audit[k].n_train)
        if k in models:
            assert r.slope == pytest.approx(models[k].slope) and r.intercept == pytest.approx(models[k].intercept)
            assert r.n_test == metrics[k].n_test
            assert (r.rmse is None and metrics[k].rmse is None) or r.rmse == pytest.approx(metrics[k].rmse)
            assert (r.r2 is None and metrics[k].r2 is None) or r.r2 == pytest.approx(metrics[k].r2)
            assert r.predicted_cases == pytest.approx(split_preds[k])
        else:
            assert r.slope is r.intercept is r.n_test is r.rmse is r.r2 is r.predicted_cases is None


def test_assignment_and_holdout_match_python(spark, sf001):
    raw = pq.read_table(f"{sf001}/case_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    records = []
    for rec in raw:
        d = brute.decode(rec["value"])
        if d is not None and d[0] is not None:
            records.append(((rec["partition"], rec["offset"]), (d[0], d[1]), d[2], d[3]))
    fitted = brute.fit([(k, x, y) for _, k, x, y in records])
    got_split = {(r.partition, r.offset): r.is_train for r in log_jobs.train_test_assignment(spark, sf001).collect()}
    labelled = [r for r in records if r[2] is not None and r[3] is not None]
    assert len(got_split) == len(labelled)
    for rid, key, x, _ in labelled:
        assert got_split[rid] == brute.is_train(key, x)
    tests = {}
    for rid, key, x, y in labelled:
        if not brute.is_train(key, x) and fitted.get(key, ("",))[0] == "ok":
            _, _, _, slope, mx, my, _ = fitted[key]
            tests.setdefault(key, []).append((y, my + slope * (x - mx)))
    got = {(r.entity, r.code): r for r in log_jobs.holdout_metrics(spark, sf001).collect()}
    assert set(got) == {k for k, v in fitted.items() if v[0] == "ok"}
    for key, r in got.items():
        pairs = tests.get(key, [])
        assert r.n_test == len(pairs)
        if not pairs:
            assert r.rmse is None and r.r2 is None
            continue
        sse = sum((y - p) ** 2 for y, p in pairs)
        mean = sum(y for y, _ in pairs) / len(pairs)
        sst = sum((y - mean) ** 2 for y, _ in pairs)
        assert r.rmse == pytest.approx(math.sqrt(sse / len(pairs)), rel=1e-7, abs=1e-7)
        if sst == 0:
            assert r.r2 is None
        elif sst > 1e-9 * max(1.0, mean * mean):
            assert r.r2 == pytest.approx(1 - sse / sst, rel=1e-6, abs=1e-6)


def test_one_training_year_over_many_partitions_has_no_slope(spark):
    rows = [(f"area{a}", "X", 2015, 100.0 + a + i) for a in range(40) for i in range(60)]
    obs = spark.createDataFrame(rows, "entity string, code string, year int, cases double").repartition(7)
    stats = fc.series_stats(obs, fc.TrendSpec(train_fraction=1.0)).collect()
    assert len(stats) == 40 and all(r.slope == 0.0 for r in stats)


def test_constant_test_values_have_no_r2(spark):
    rows = [(f"area{a}", "X", 1990 + i % 30, 0.1 + a) for a in range(40) for i in range(90)]
    obs = spark.createDataFrame(rows, "entity string, code string, year int, cases double").repartition(7)
    spec = fc.TrendSpec()
    scores = yearly.holdout_metrics(obs, spec).collect()
    assert len(scores) == 40 and all(r.r2 is None for r in scores)
