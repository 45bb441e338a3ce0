from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelcast.plans import log_jobs, review_jobs
from tests import brute


def _named(path):
    raw = pq.read_table(f"{path}/case_messages.parquet", columns=["value"]).to_pylist()
    out = []
    for rec in raw:
        d = brute.decode(rec["value"])
        if d is not None and d[0] is not None:
            out.append(d)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_series_repeats_matches_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    obs = Counter(_named(path))
    want = {}
    for (e, c, y, v), n in obs.items():
        rec = want.setdefault((e, c), [0, 0, 0])
        rec[0] += n
        rec[1] += 1
        rec[2] = max(rec[2], n)
    got = {(r.entity, r.code): (r.n_records, r.n_distinct, r.max_copies, r.n_repeats) for r in review_jobs.series_repeats(spark, path).collect()}
    assert got == {k: (a, b, m, a - b) for k, (a, b, m) in want.items()}


def test_forecast_drift_partitions_keys(spark, sf001):
    drift = review_jobs.forecast_drift(spark, sf001)
    rows = drift.collect()
    new = {(r.entity, r.code) for r in log_jobs.log_forecast(spark, sf001).collect()}
    stored = {(r.entity, r.code) for r in spark.read.parquet(f"{sf001}/forecast_store.parquet").where("year = 2026").collect()}
    by_status = Counter(r.status for r in rows)
    assert by_status["new"] == len(new - stored)
    assert by_status["kept"] == len(stored - new)
    assert by_status["changed"] + by_status["unchanged"] == len(new & stored)
    assert len(rows) == len(new | stored)
    for r in rows:
        if r.status == "changed":
            assert r.change == pytest.approx(r.new_cases - r.stored_cases, nan_ok=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_series_revisions_matches_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    raw = pq.read_table(f"{path}/case_messages.parquet", columns=["partition", "offset", "timestamp", "value"]).to_pylist()
    groups = {}
    for rec in raw:
        d = brute.decode(rec["value"])
        if d is None or d[0] is None or d[2] is None or d[3] is None:
            continue
        groups.setdefault((d[0], d[1], d[2]), []).append(((rec["timestamp"], rec["partition"], rec["offset"]), d[3]))
    got = {(r.entity, r.code, r.year): r for r in review_jobs.series_revisions(spark, path).collect()}
    assert set(got) == set(groups)
    for k, recs in groups.items():
        r = got[k]
        recs.sort()
        vals = [v for _, v in recs]
        assert (r.n_records, r.n_values) == (len(vals), len(set(vals)))
        assert (r.first_cases, r.last_cases, r.min_cases, r.max_cases) == (vals[0], vals[-1], min(vals), max(vals))


def test_scorecard_summary_condenses_the_scorecard(spark, sf001):
    card = log_jobs.series_scorecard(spark, sf001).collect()
    summary = {r.status: r for r in review_jobs.scorecard_summary(spark, sf001).collect()}
    assert set(summary) == {r.status for r in card}
    for status, row in summary.items():
        rows = [r for r in card if r.status == status]
        assert row.n_series == len(rows)
        assert row.n_rows == sum(r.n_rows for r in rows)
        assert row.n_scored == sum(1 for r in rows if (r.n_test or 0) > 0)
        assert row.n_negative_r2 == sum(1 for r in rows if r.r2 is not None and r.r2 < 0)
        rmses = sorted(r.rmse for r in rows if r.rmse is not None)
        if rmses:
            assert row.mean_rmse == pytest.approx(sum(rmses) / len(rmses))
            rank = sum(1 for v in rmses if v <= row.median_rmse)
            assert abs(rank - 0.5 * len(rmses)) <= 0.001 * len(rmses) + 1
        else:
            assert row.mean_rmse is None and row.median_rmse is None
