import os
import shutil

import pyarrow.parquet as pq
import pytest

from panelcast.plans import log_jobs
from panelcast.plans.common import forecast_table
from panelcast.session import STREAMING_CONF
from panelcast.streaming import start_forecast_stream, start_ingest_stream


def _segments(sf001, scratch, parts=4):
    """Split the stored log into offset-ordered segment files, one per trigger."""
    table = pq.read_table(f"{sf001}/case_messages.parquet").sort_by([("offset", "ascending")])
    n = table.num_rows
    folder = f"{scratch}/log"
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        files.append((f"{folder}/part-{i:03d}.parquet", table.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return folder, files


def _write(path, tbl):
    import os
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(tbl, path)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture(params=["default", "rocksdb"])
def state_store(spark, request):
    before = spark.conf.get(PROVIDER)
    if request.param == "rocksdb":
        spark.conf.set(PROVIDER, STREAMING_CONF[PROVIDER])
    yield request.param
    spark.conf.set(PROVIDER, before)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stream_forecast_survives_restart(spark, data_root, scratch, name, state_store):
    sf001 = f"{data_root}/{name}"
    folder, files = _segments(sf001, scratch)
    table = forecast_table(spark, f"{scratch}/forecasts", f"{sf001}/forecast_store.parquet")
    ck = f"{scratch}/ck"
    for path, tbl in files[:2]:
        _write(path, tbl)
    q = start_forecast_stream(spark, folder, table, ck, max_per_trigger=1)
    q.awaitTermination()
    first_versions = table.versions()
    assert len(first_versions) == 2
    for path, tbl in files[2:]:
        _write(path, tbl)
    q = start_forecast_stream(spark, folder, table, ck, max_per_trigger=1)
    q.awaitTermination()
    assert len(table.versions()) == 4
    batch = log_jobs.forecast_upsert(spark, sf001, f"{scratch}/batch")
    got, want = _sorted(table.read()), _sorted(batch)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:3] == b[:3]
        if a[3] is None or b[3] is None or b[3] != b[3]:
            assert (a[3] is None and b[3] is None) or (a[3] != a[3] and b[3] != b[3])
        else:
            assert abs(a[3] - b[3]) <= 1e-6 * max(1.0, abs(b[3]))


def test_stream_ingest_exactly_once(spark, sf001, scratch):
    folder, files = _segments(sf001, scratch, parts=3)
    ck, out = f"{scratch}/ck", f"{scratch}/history"
    _write(*files[0])
    start_ingest_stream(spark, folder, out, ck).awaitTermination()
    for f in files[1:]:
        _write(*f)
    start_ingest_stream(spark, folder, out, ck, max_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out)
    want = log_jobs.log_history_load(spark, sf001, f"{scratch}/batch")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_batch_without_eligible_change_writes_nothing(spark, scratch):
    from pyspark.sql import functions as F

    from panelcast.functions.codec import encode_observation

    def segment(rows, name, first_offset):
        # made-up observations for the test, in the log's record layout
        obs = spark.createDataFrame(rows, "entity string, code string, year int, cases double")
        records = obs.select(
            F.lit(None).cast("binary").alias("key"),
            encode_observation(F.col("entity"), F.col("code"), F.col("year"), F.col("cases")).alias("value"),
            F.lit("case-counts").alias("topic"),
            F.lit(0).alias("partition"),
            (F.monotonically_increasing_id() + first_offset).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        records.coalesce(1).write.parquet(f"{scratch}/stage/{name}")
        part = [f for f in os.listdir(f"{scratch}/stage/{name}") if f.endswith(".parquet")][0]
        os.makedirs(f"{scratch}/log", exist_ok=True)
        shutil.copy(f"{scratch}/stage/{name}/{part}", f"{scratch}/log/{name}.parquet")

    segment([("A", "X", 2018, 1.0), ("A", "X", 2019, 2.0), ("A", "X", 2020, 3.0)], "s0", 0)
    table = forecast_table(spark, f"{scratch}/forecasts", None)
    start_forecast_stream(spark, f"{scratch}/log", table, f"{scratch}/ck", max_per_trigger=1).awaitTermination()
    assert table.versions() == [1]
    segment([("B", "Y", 2019, 5.0)], "s1", 100)
    start_forecast_stream(spark, f"{scratch}/log", table, f"{scratch}/ck", max_per_trigger=1).awaitTermination()
    assert table.versions() == [1]
    assert [(r.entity, r.code) for r in table.read().collect()] == [("A", "X")]


def test_jobs_share_a_warehouse_in_any_order(spark, sf001, scratch):
    from panelcast.plans import stream_jobs

    def rows(df):
        return sorted((r.entity, str(r.code), r.year, round(r.predicted_cases, 3)) for r in df.collect() if r.predicted_cases == r.predicted_cases)

    expected = rows(log_jobs.forecast_upsert(spark, sf001, f"{scratch}/alone"))
    ingested = stream_jobs.stream_ingest(spark, sf001, f"{scratch}/ingest-alone").count()
    shared = f"{scratch}/shared"
    log_jobs.log_forecast(spark, sf001, shared)
    streamed = rows(stream_jobs.stream_forecast(spark, sf001, shared))
    assert [r[:3] for r in streamed] == [r[:3] for r in expected]
    assert stream_jobs.stream_ingest(spark, sf001, shared).count() == ingested
