import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.functions.codec import decode_observation, encode_observation
from panelcast.plans import log_jobs
from panelcast.schemas import MEASURE
from tests import brute


def _payloads(spark, texts):
    rows = [(i, None if t is None else (t if isinstance(t, bytes) else t.encode("utf-8"))) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "id int, value binary")


def _decode(spark, texts, with_reason=False):
    out = decode_observation(_payloads(spark, texts), "value", with_reason).orderBy("id").collect()
    return out


# Payloads below are made up for the tests, in the producers' JSON layout.
def msg(entity='"A"', code='"X"', year="2016", measure="5"):
    return '{"Entity": %s, "Code": %s, "Year": %s, "%s": %s}' % (entity, code, year, MEASURE, measure)


def test_measure_forms(spark):
    rows = _decode(spark, [msg(measure="5"), msg(measure="5.0"), msg(measure="3000000000"), msg(measure='"5"'), "oops"])
    assert [r.cases for r in rows] == [5.0, 5.0, 3e9, None, None]
    assert rows[4].entity is None and rows[4].year is None and rows[4].code is None


def test_nan_tokens_and_strings(spark):
    rows = _decode(spark, [msg(measure="NaN"), msg(measure='"NaN"'), msg(code="NaN"), msg(code='"nan"'), msg(code="null")])
    assert rows[0].cases is None and rows[1].cases is None
    assert [r.code for r in rows[2:]] == [None, None, None]


def test_year_forms(spark):
    rows = _decode(spark, [msg(year="2016.0"), msg(year='"2016"'), msg(year="3000000000"), msg(year="-5")])
    assert [r.year for r in rows] == [None, None, None, -5]
    # a bad field leaves the others intact
    assert all(r.cases == 5.0 and r.entity == "A" for r in rows)


def test_code_quotes_and_unicode(spark):
    rows = _decode(spark, [msg(code='"\\"XAC\\""'), msg(code='"NAN"'), msg(entity='"D\\u00fcnlo"'), msg(entity='"Dünlo"'), msg(entity='"World "')])
    assert rows[0].code == "XAC" and rows[1].code == "NAN"
    assert rows[2].entity == rows[3].entity == "Dünlo"
    assert rows[4].entity == "World "


def test_broken_payloads(spark):
    # deliberately corrupted payloads, made up for the test: truncated JSON,
    # empty, an empty object, non-objects, NULL and invalid UTF-8
    texts = ['{"Entity": "A", "Co', "", "{}", "[1, 2]", "5", None, b"\xff\xfe{}"]
    rows = _decode(spark, texts, with_reason=True)
    assert all(r.entity is None and r.cases is None for r in rows)
    reasons = [r.reject_reason for r in rows]
    assert reasons[:6] == ["not_json", "not_json", None, "not_json", "not_json", "not_json"]


def test_a_payload_is_exactly_one_object(spark):
    # made-up payloads that start with a good object and go on, and some that only look odd
    tails = [',"x":2', "," + msg(), ',"payload":' + msg(entity='"B"'), "]", ",", " x", "{}", "\n", "  "]
    texts = [msg() + tail for tail in tails] + ["null", "[" + msg() + "]", '{"after": 1}', '{"after": 1},{"after": 1}']
    rows = _decode(spark, texts, with_reason=True)
    assert [r.reject_reason is None for r in rows] == [False] * 7 + [True] * 2 + [False] * 2 + [True, False]
    assert [r.entity for r in rows] == [None] * 7 + ["A"] * 2 + [None] * 4


def test_reject_reasons(spark):
    texts = [msg(), msg(year='"2016"'), msg(measure='"412"'), msg(measure="NaN"), msg(measure='"NaN"'),
             msg(year="null", measure="null"), '{"Entity": "A"}', msg(year="2016.0")]
    reasons = [r.reject_reason for r in _decode(spark, texts, with_reason=True)]
    assert reasons == [None, "bad_field", "bad_field", None, "bad_field", None, None, "bad_field"]


def test_encode_round_trip(spark):
    rows = [("Åland  ", "NaN", 2016, 412.5), ("B", None, None, None), ("Кострома", '"XAB"', 1990, 3e9)]
    df = spark.createDataFrame(rows, "entity string, code string, year int, cases double")
    enc = df.select(encode_observation(F.col("entity"), F.col("code"), F.col("year"), F.col("cases")).alias("value"))
    back = decode_observation(enc, "value").select("entity", "code", "year", "cases").collect()
    assert [tuple(r) for r in back] == [("Åland  ", None, 2016, 412.5), ("B", None, None, None), ("Кострома", "XAB", 1990, 3e9)]
    for r in enc.collect():
        obj = json.loads(r.value.decode("utf-8"))
        assert not any(isinstance(v, float) and math.isnan(v) for v in obj.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_json(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {(r.partition, r.offset): r for r in log_jobs.log_decode(spark, path).collect()}
    raw = pq.read_table(f"{path}/case_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    assert len(got) == len(raw)
    for rec in raw:
        want = brute.decode(rec["value"])
        if want is None:
            continue
        r = got[(rec["partition"], rec["offset"])]
        assert (r.entity, r.code, r.year, r.cases) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_match_python_json(spark, data_root, folder, scratch):
    path = f"{data_root}/{folder}"
    got = {(r.partition, r.offset): r.reason for r in log_jobs.log_rejects(spark, path, scratch).collect()}
    raw = pq.read_table(f"{path}/case_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    for rec in raw:
        want = brute.reject_reason(rec["value"])
        if want == "skip":
            continue
        assert got.get((rec["partition"], rec["offset"])) == want


def test_series_lookup_is_exact_and_null_safe(spark, sf001):
    world = log_jobs.series_lookup(spark, sf001)
    assert world.count() > 0
    assert world.where("entity != 'World' OR code != 'XWLD' OR code IS NULL").count() == 0
    nulls = log_jobs.series_lookup(spark, sf001, entity="World", code=None)
    assert nulls.where("code IS NOT NULL").count() == 0
    padded = log_jobs.series_lookup(spark, sf001, entity="World ", code="XWLD")
    assert padded.where("entity != 'World '").count() == 0


def test_payload_must_be_one_object(spark):
    good = '{"Entity": "A", "Code": "XAA", "Year": 2019, "%s": 5}' % MEASURE
    # made-up payloads around one good object
    bad = [good + " trailing", good + good, good.replace('"', "'"), "[" + good + "]", "5", "", "{"]
    df = spark.createDataFrame([(i, text.encode()) for i, text in enumerate([good, *bad])], "i int, value binary")
    rows = {r.i: r for r in decode_observation(df, with_reason=True).collect()}
    assert rows[0].entity == "A" and rows[0].cases == 5.0 and rows[0].reject_reason is None
    for i in range(1, len(bad) + 1):
        assert rows[i].reject_reason == "not_json" and rows[i].entity is None and rows[i].cases is None, bad[i - 1]


def test_huge_numbers_and_bare_nan_names(spark):
    texts = ['{"Entity": "A", "Year": 2019, "%s": 1e400}' % MEASURE, '{"Entity": NaN, "Year": 2019, "%s": 5}' % MEASURE]
    df = spark.createDataFrame([(i, text.encode()) for i, text in enumerate(texts)], "i int, value binary")
    huge, unnamed = decode_observation(df, with_reason=True).orderBy("i").collect()
    assert huge.cases == float("inf") and huge.reject_reason is None
    assert unnamed.entity is None and unnamed.cases == 5.0
