"""Analyses of the log's series against plain Python over the decoded records."""

import math
import random
from statistics import fmean, median

import pytest

from panelcast.operators import patterns, yearly
from panelcast.operators.forecast import TrendSpec, fit_trends
from panelcast.operators.intervals import forecast_intervals, t_within
from panelcast.operators.suspects import suspect_counts
from panelcast.plans import analysis_jobs, log_jobs

SPEC = TrendSpec(required=("entity",))
DDL = "entity string, code string, year int, cases double"


@pytest.fixture(scope="module", params=["made", "sf0.01", "odd"])
def records(request, spark, data_root):
    """Made-up series with repeats, gaps, straight lines, kinks, constants and odd years; and the stored logs."""
    if request.param != "made":
        decoded = log_jobs.log_decode(spark, f"{data_root}/{request.param}").select("entity", "code", "year", "cases")
        return decoded.persist()
    rng = random.Random(3)
    rows = [(None, "X", 2000, 1.0), ("lone", None, 2001, 5.0), ("gap", "X", None, 5.0), ("gap", "X", 2000, None)]
    for i in range(60):
        start, kink = rng.randint(1985, 2005), rng.randint(1990, 2015)
        noise, base = rng.choice([0, 1, 50]), rng.choice([0, 10, 1e9])
        for year in rng.sample(range(start, 2025), rng.randint(1, 2025 - start)):
            value = base + (i % 7) * (year - start) + (i % 5 - 2) * 20 * max(0, year - kink) + noise * rng.random()
            rows += [(f"area{i}", None if i % 9 == 0 else "X", year, value)] * rng.choice([1, 1, 1, 3])
    rows += [("flat", "X", y, 7.0) for y in range(2000, 2020)] + [("typo", "X", y, 3.0 * y) for y in [*range(2000, 2010), 20160]]
    return spark.createDataFrame(rows, DDL).repartition(5).persist()


@pytest.fixture(scope="module")
def series(records):
    found = {}
    for r in records.where("entity IS NOT NULL AND year IS NOT NULL AND cases IS NOT NULL").collect():
        found.setdefault((r.entity, r.code), []).append((r.year, r.cases))
    return found


def line(points):
    """Slope, mean x, mean y and squared error of the least-squares line."""
    mx, my = fmean(x for x, _ in points), fmean(y for _, y in points)
    sxx = math.fsum((x - mx) ** 2 for x, _ in points)
    slope = math.fsum((x - mx) * (y - my) for x, y in points) / sxx if len({x for x, _ in points}) > 1 else 0.0
    return slope, mx, my, math.fsum((y - my - slope * (x - mx)) ** 2 for x, y in points)


def close(a, b, scale=1.0):
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-7 * max(1.0, scale))


def test_rolling_backtest(records, series):
    expected = {}
    for key, points in series.items():
        for year in {x for x, _ in points}:
            earlier = [p for p in points if p[0] < year]
            if len(earlier) >= 2:
                slope, mx, my, _ = line(earlier)
                actual = fmean(y for x, y in points if x == year)
                expected[*key, year] = (len(earlier), max(0.0, my + slope * (year - mx)), actual, max(abs(y) for _, y in points))
    found = {(r.entity, r.code, r.year): r for r in yearly.rolling_backtest(records, SPEC).collect()}
    assert found.keys() == expected.keys()
    for key, (n, predicted, actual, scale) in expected.items():
        r = found[key]
        assert r.n_train == n and close(r.actual_cases, actual) and close(r.predicted_cases, predicted, scale), key


def test_trend_breaks(records, series):
    expected = {}
    for key, points in series.items():
        years = sorted({x for x, _ in points})
        if len({y for _, y in points}) < 2 or len(years) < 6:
            continue
        splits = {b: [line([p for p in points if (p[0] >= b) == after]) for after in (False, True)] for b in years[3:-2]}
        errors = {b: sides[0][3] + sides[1][3] for b, sides in splits.items()}
        mean = fmean(y for _, y in points)
        limit = min(errors.values()) + 1e-9 * sum((y - mean) ** 2 for _, y in points)
        best = min(b for b, error in errors.items() if error <= limit)
        one, n = line(points)[3], len(points)
        expected[key] = (best, splits[best][0][0], splits[best][1][0], math.sqrt(one / n), math.sqrt(errors[best] / n))
    found = {(r.entity, r.code): r for r in yearly.trend_breaks(records, SPEC).collect()}
    assert found.keys() == expected.keys() and expected
    for key, values in expected.items():
        scale = max(abs(y) for _, y in series[key])
        assert found[key].break_year == values[0], key
        assert all(close(a, b, scale) for a, b in zip(tuple(found[key])[3:], values[1:], strict=True)), (found[key], values)
        assert found[key].rmse_two <= found[key].rmse_one


def test_suspect_counts(spark, records, series):
    # made-up errors beside the given series: a slipped digit given twice, a wrong sign, a far year
    errors = [("err", None, y, v) for y, v in [(2001, 100.0), (2002, 104.0), (2003, 1020.0), (2003, 1020.0), (2004, 98.0), (2005, 102.0), (2006, -99.0), (2007, 101.0), (2008, 99.0), (2**31 - 1, 5.0)]]
    expected = []
    points = [(key, x, y) for key, values in series.items() for x, y in values] + [((e, c), x, y) for e, c, x, y in errors]
    by_key = {}
    for key, x, y in points:
        by_key.setdefault(key, {}).setdefault(x, []).append(y)
    judged = {}
    for key, x, y in points:
        if (key, x) not in judged:
            near = [v for year in range(x - 3, x + 4) for v in by_key[key].get(year, [])]
            middle = median(near)
            judged[key, x] = middle, median(abs(v - middle) for v in near)
        middle, typical = judged[key, x]
        if abs(y - middle) > max(10 * typical, abs(middle) / 2, 10):
            expected.append((*key, x, y, middle, typical))
    usable = records.where("entity IS NOT NULL AND year IS NOT NULL AND cases IS NOT NULL")
    found = suspect_counts(usable.union(spark.createDataFrame(errors, DDL)), SPEC)
    order = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected, key=order)
    assert sum(row[0] == "err" for row in expected) == 3


def test_best_model(records, series):
    def predict(points, year):
        slope, mx, my, _ = line(points)
        growth, gx, gy, _ = line([(x, math.log1p(y)) for x, y in points])
        values = {"last": points[-1][1], "line": my + slope * (year - mx), "growth": math.expm1(min(700, gy + growth * (year - gx)))}
        return {model: max(0.0, value) for model, value in values.items()}

    expected = {}
    for key, points in series.items():
        means = [(x, max(0.0, fmean(v for t, v in points if t == x))) for x in sorted({x for x, _ in points if x < 2026})]
        replays = [(predict(means[:i], means[i][0]), means[i][1]) for i in range(3, len(means))]
        if replays:
            errors = {m: fmean(abs(p[m] - v) for p, v in replays) for m in ("last", "line", "growth")}
            limit = min(errors.values()) + 1e-6 * max(v for _, v in means)
            expected[key] = (errors, limit, predict(means, 2026))
    found = {(r.entity, r.code): r for r in yearly.best_model_forecast(records, SPEC).collect()}
    assert found.keys() == expected.keys() and expected
    for key, (errors, limit, values) in expected.items():
        r, scale = found[key], max(abs(y) for _, y in series[key])
        assert r.model == next(m for m in errors if errors[m] <= limit), (r, errors)
        assert close(r.mean_error, errors[r.model], scale) and close(r.predicted_cases, values[r.model], scale)


def test_intervals_follow_the_fitted_lines(records, series):
    from tests import brute

    bounds = {(r.entity, r.code): r for r in forecast_intervals(records, SPEC).collect()}
    models = {(r.entity, r.code): r for r in fit_trends(records, SPEC).collect()}
    assert bounds.keys() == models.keys()
    for key, r in bounds.items():
        points = [(x, y) for x, y in series[key] if brute.is_train(key, x)]
        slope, mx, my, error = line(points)
        n, value, scale = len(points), my + slope * (2026 - mx), max(abs(y) for _, y in points)
        assert r.n_train == n and close(r.predicted_cases, max(0.0, value), scale)
        if n < 3 or len({x for x, _ in points}) < 2:
            assert r.lower is r.upper is None
            continue
        unit = math.sqrt(error / (n - 2) * (1 + 1 / n + (2026 - mx) ** 2 / sum((x - mx) ** 2 for x, _ in points)))
        assert r.lower <= r.predicted_cases <= r.upper
        if r.lower > 0 and unit > 1e-4 * scale:  # the half width, as a multiple of the unit, holds 95 % of the distribution
            assert t_within((r.upper - r.lower) / 2 / unit, n - 2) == pytest.approx(0.95, abs=1e-6)


def test_interval_of_three_points(spark):
    rows = [("a", "x", 2000, 10.0), ("a", "x", 2001, 12.0), ("a", "x", 2002, 15.0)]
    r = forecast_intervals(spark.createDataFrame(rows, DDL), TrendSpec(train_fraction=1.0)).first()
    assert (r.n_train, r.lower) == (3, 0.0) and round(r.predicted_cases, 2) == 74.83 and round(r.upper, 2) == 166.73


@pytest.mark.parametrize("k", [1, 3, 5])
def test_patterns_are_settled(records, series, k):
    found = patterns.spread_patterns(records, SPEC, k).collect()
    expected = {}
    for key, points in series.items():
        means = [[y for x, y in points if a <= x <= b] for a, b in patterns.PERIODS]
        if all(means) and sum(map(fmean, means)) > 0:
            expected[key] = [fmean(m) / sum(map(fmean, means)) for m in means]
    assert {(r.entity, r.code) for r in found} == expected.keys()
    groups = {}
    for r in found:
        shape = tuple(r)[3:]
        assert shape == pytest.approx(expected[r.entity, r.code], abs=1e-9)
        groups.setdefault(r.pattern, []).append(shape)
    assert set(groups) <= set(range(1, k + 1)) and len(groups) == min(k, len({shape for g in groups.values() for shape in g}))
    centres = {g: [fmean(column) for column in zip(*shapes, strict=True)] for g, shapes in groups.items()}
    for g, shapes in groups.items():
        for shape in shapes:
            assert math.dist(shape, centres[g]) <= 1.01 * min(math.dist(shape, c) for c in centres.values()) + 1e-6


def test_few_distinct_shapes(spark):
    rows = [(f"a{i}", "x", year, float(year - 2000 if i % 2 else 10)) for i in range(6) for year in range(2006, 2021)]
    found = patterns.spread_patterns(spark.createDataFrame(rows, DDL), TrendSpec(), 5).collect()
    assert len({r.pattern for r in found}) == 2 and len({(r.pattern, int(r.entity[1]) % 2) for r in found}) == 2
    assert patterns.spread_patterns(spark.createDataFrame([], DDL), TrendSpec(), 5).count() == 0


def test_forecasts_add_up_level_by_level(spark, scratch):
    # made-up forecasts; country B has none of its own, and those of country C are all 0
    rows = [
        ("World", "XWLD", 2026, 100.0), ("A", " xaa ", 2026, 30.0), ("C", "XCC", 2026, 10.0), ("none", '"NaN"', 2026, 5.0),
        ("a1", "XAA.1_1", 2026, 1.0), ("a2", "XAA.2_1", 2026, 2.0), ("b1", "XBB.1_1", 2026, 4.0), ("c1", "XCC.1_1", 2026, 0.0),
        ("old", "XDD", 2025, 9.0), ("odd", "XEE", 2026, float("nan")), ("short", "XAA.", 2026, 3.0),
    ]
    spark.createDataFrame(rows, "entity string, code string, year int, predicted_cases double").write.parquet(f"{scratch}/forecast_store.parquet")
    found = {r.entity: (r.level, round(r.adjusted_cases, 9)) for r in analysis_jobs.consistent_forecasts(spark, scratch).collect()}
    assert found == {
        "World": ("world", 100.0), "A": ("country", 75.0), "C": ("country", 25.0), "a1": ("district", 25.0), "a2": ("district", 50.0),
        "b1": ("district", 4.0), "c1": ("district", 0.0),
    }
