import math
import re

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelcast.functions.cleaning import scrub_number
from panelcast.operators import forecast as fc
from panelcast.operators import reports as R
from panelcast.plans import log_jobs

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.floats(min_value=0, max_value=1e6, allow_nan=False), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.25, 0.5, 0.95, 1.0]))
def test_exact_quantile_property(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    want = float(np.quantile(np.array(values), q, method="linear"))
    assert R.exact_quantile(df, "v", q).first()[0] == pytest.approx(want, rel=1e-12, abs=1e-9)


@SETTINGS
@given(st.lists(st.floats(min_value=-1e3, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_histogram_counts_sum(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "predicted_cases double")
    bins = R.histogram(df).collect()
    assert sum(b.n for b in bins) == len(values)
    assert all(1 <= b.bin <= 20 for b in bins)


def _py_scrub(text):
    kept = re.sub(r"[^0-9.]", "", text or "")
    if kept == "":
        return 0.0
    try:
        return float(kept)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.,<>- na/e", max_size=8)), min_size=1, max_size=30))
def test_scrub_number_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(scrub_number("t")).collect()]
    for g, t in zip(got, texts):
        w = _py_scrub(t)
        assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w))


def test_forecasts_are_non_negative_and_survive_repartitioning(spark, sf001):
    obs = log_jobs.read_decoded(spark, f"{sf001}/case_messages.parquet")
    a = {(r.entity, r.code): r.predicted_cases for r in fc.forecast(obs, log_jobs.LOG_SPEC).collect()}
    b = {(r.entity, r.code): r.predicted_cases for r in fc.forecast(obs.repartition(5, "year"), log_jobs.LOG_SPEC).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-9) for k in a)
    assert all(v >= 0 for v in a.values())
