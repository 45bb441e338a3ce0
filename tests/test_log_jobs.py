import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelcast.plans import log_jobs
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
def test_series_keys_and_history_load(spark, data_root, folder, scratch):
    path = f"{data_root}/{folder}"
    named = _named(path)
    keys = {(r.entity, r.code) for r in log_jobs.series_keys(spark, path).collect()}
    assert keys == {(e, c) for e, c, _, _ in named}
    history = Counter(tuple(r) for r in log_jobs.log_history_load(spark, path, scratch).collect())
    assert history == Counter(named)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_upsert_matches_python_merge(spark, data_root, folder, scratch):
    path = f"{data_root}/{folder}"
    fitted = brute.fit([((e, c), y, v) for e, c, y, v in _named(path)])
    new = {(k[0], k[1], 2026): v[6] for k, v in fitted.items() if v[0] == "ok"}
    stored = pq.read_table(f"{path}/forecast_store.parquet").to_pylist()
    want = {(r["entity"], r["code"], r["year"]): r["predicted_cases"] for r in stored if (r["entity"], r["code"], r["year"]) not in new}
    assert len(want) == sum(1 for r in stored if (r["entity"], r["code"], r["year"]) not in new)
    want.update(new)
    got = {(r.entity, r.code, r.year): r.predicted_cases for r in log_jobs.forecast_upsert(spark, path, scratch).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        g = got[k]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            assert g is None or math.isnan(g)
        else:
            assert math.isclose(g, v, rel_tol=1e-9, abs_tol=1e-9), k
