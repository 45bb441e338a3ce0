"""Jobs that follow the newest record of every area and year, and the run from file to report."""

import csv
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from panelcast.plans import analysis_jobs, csv_jobs, log_jobs, refresh_jobs, report_jobs
from panelcast.plans.common import alert_table, current_history_table
from panelcast.schemas import LOG_SCHEMA, MEASURE
from panelcast.sources.log import joint_log
from panelcast.streaming import start_current_history_stream, start_surge_stream
from tests.test_streaming import _segments, _write


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def newest(spark, tables):
    """Per entity, code and year the order, count and place of the newest record with a count."""
    found = {}
    for r in log_jobs.log_decode(spark, tables).where("entity IS NOT NULL AND year IS NOT NULL AND cases IS NOT NULL").collect():
        order = (r.timestamp, r.topic, r.partition, r.offset)
        key = (r.entity, r.code, r.year)
        if key not in found or order > found[key][0]:
            found[key] = (order, r.cases)
    return found


def write_file(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return path


def test_stream_keeps_the_newest_count(spark, tables, newest, scratch):
    folder, files = _segments(tables, scratch, parts=3)
    table = current_history_table(spark, f"{scratch}/current")

    def run(source=folder, checkpoint="ck"):
        start_current_history_stream(spark, source, table, f"{scratch}/{checkpoint}", max_per_trigger=1).awaitTermination()
        return {(r.entity, r.code, r.year): (r.published_at, r.incidence_number) for r in table.read().collect()}

    _write(*files[0])
    run()
    for file in files[1:]:
        _write(*file)
    expected = {key: (order[0], cases) for key, (order, cases) in newest.items()}
    assert run() == expected
    # a log that starts with its newest part: the older records that follow write only keys not seen before
    for (path, _), (_, records) in zip(files, reversed(files), strict=True):
        _write(path.replace("/log/", "/reversed/"), records)
    assert run(f"{scratch}/reversed", "again") == expected


@pytest.mark.parametrize("factor", [2.0, 1.05])
def test_surges_are_raised_and_withdrawn(spark, tables, newest, scratch, factor):
    folder, files = _segments(tables, scratch, parts=3)
    table = alert_table(spark, f"{scratch}/alerts")

    def run(source=folder, checkpoint="ck"):
        start_surge_stream(spark, source, table, f"{scratch}/{checkpoint}", factor, max_per_trigger=1).awaitTermination()
        return {tuple(r)[:3]: tuple(r)[3:6] for r in table.read().where("raised").collect()}

    _write(*files[0])
    run()
    for file in files[1:]:
        _write(*file)
    expected = {}
    for (entity, code, year), (_, cases) in newest.items():
        _, before = newest.get((entity, code, year - 1), (None, -1.0))
        if cases > 0 and before >= 0 and cases >= factor * before:
            expected[entity, code, year] = (cases, before, cases / before if before else None)
    assert run() == expected
    assert run() == expected  # nothing new


def test_a_revision_withdraws_its_alert(spark, scratch):
    # made-up counts: 10, then 50 a year later, then the first revised to 40
    def message(offset, year, cases):
        value = f'{{"Entity": "A", "Code": "X", "Year": {year}, "{MEASURE}": {cases}}}'.encode()
        return (None, value, "t", 0, offset, datetime(2026, 1, 1 + offset), 0)

    table, standing = alert_table(spark, f"{scratch}/alerts"), []
    for row in (message(0, 2001, 10), message(1, 2002, 50), message(2, 2001, 40)):
        spark.createDataFrame([row], LOG_SCHEMA).write.mode("append").parquet(f"{scratch}/log")
        start_surge_stream(spark, f"{scratch}/log", table, f"{scratch}/ck").awaitTermination()
        standing.append([(r.year, r.growth) for r in table.read().where("raised").collect()])
    assert standing == [[], [(2002, 5.0)], []]


def test_large_logs_stream_in_bounded_batches(spark, data_root, scratch, monkeypatch):
    folder, files = _segments(f"{data_root}/sf0.001", scratch, parts=3)
    for file in files:
        _write(*file)
    monkeypatch.setattr("panelcast.sources.log.BATCH_BYTES", 1)
    query = start_surge_stream(spark, folder, alert_table(spark, f"{scratch}/alerts"), f"{scratch}/ck")
    query.awaitTermination()
    batches = [p for p in query.recentProgress if p.numInputRows]
    assert len(batches) == 3
    assert any(name.startswith("rocksdb") for name in batches[0].stateOperators[0].customMetrics)


def test_only_changes_are_published(spark, tables, newest, scratch):
    key, (_, cases) = next((k, v) for k, v in newest.items() if k[1])
    # made-up rows: an equal count, a revision given twice, a new area, and rows that cannot be used
    revised = next(k for k in newest if k[1] and k != key)
    rows = [
        [*key, repr(cases)], [*revised, "1.5"], [*revised, repr(newest[revised][1] + 7)], ["New  area", "NaN", 2020, "3"],
        ["", "X", 2020, "3"], ["A", "X", "", "3"], ["A", "X", 2020, ""], ["A", "X", 2020, "NaN"],
    ]
    drop = write_file(f"{scratch}/drop.csv", ["entity", "code", "year", "incidence_number"], rows)
    log = f"{tables}/case_messages.parquet"
    found = {tuple(r)[:3]: tuple(r)[3:] for r in csv_jobs.csv_publish_changes(spark, drop, f"{scratch}/log", log).collect()}
    largest = max(1.5, newest[revised][1] + 7)
    assert found == {revised: (largest, newest[revised][1], "changed"), ("New  area", None, 2020): (3.0, None, "new")}
    again = csv_jobs.csv_publish_changes(spark, drop, f"{scratch}/log", joint_log(log, f"{scratch}/log"))
    assert again.count() == 0


def test_mistyped_records_are_recovered_once(spark, tables, scratch):
    log = f"{tables}/case_messages.parquet"
    found = log_jobs.recover_rejects(spark, tables, f"{scratch}/log").collect()
    reasons = {(r.topic, r.partition, r.offset): r.reason for r in log_jobs.log_rejects(spark, tables).collect()}
    assert found and all(reasons[r.topic, r.partition, r.offset] == "bad_field" for r in found)
    both = joint_log(log, f"{scratch}/log")
    assert log_jobs.recover_rejects(spark, tables, f"{scratch}/log", log=both).count() == 0
    published = log_jobs.log_decode(spark, tables, log=both).subtract(log_jobs.log_decode(spark, tables)).collect()
    assert {(r.entity, r.code, r.year, r.cases) for r in published} == {(r.entity, r.code, r.year, r.cases) for r in found}


def test_forms_of_mistyped_numbers(spark, scratch):
    # made-up payloads with mistyped fields
    forms = [('"2016"', "5"), ("2016.0", "5"), ("2016", '"-4.5"'), ("2016.5", "5"), ('"4e3"', "5"), ("2016", '"4,5"'), ("3e9", "5"), ("2.016e3", "5")]
    values = [f'{{"Entity": "a{i}", "Code": "X", "Year": {year}, "{MEASURE}": {cases}}}'.encode() for i, (year, cases) in enumerate(forms)]
    rows = [(None, value, "t", 0, i) for i, value in enumerate(values)]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    log.selectExpr("*", "current_timestamp() AS timestamp", "0 AS timestampType").write.parquet(f"{scratch}/case_messages.parquet")
    found = {r.entity: (r.year, r.cases) for r in log_jobs.recover_rejects(spark, scratch, f"{scratch}/log").collect()}
    assert found == {"a0": (2016, 5.0), "a1": (2016, 5.0), "a2": (2016, -4.5), "a7": (2016, 5.0)}


def test_stored_forecasts_meet_the_newest_counts(spark, tables, newest):
    def match(code):
        text = None if code is None else code.replace('"', "")
        return None if text in (None, "NaN", "nan", "") else text.upper().strip()

    actual = {}
    for (entity, code, year), value in newest.items():
        key = (entity, match(code), year)
        actual[key] = max(actual.get(key, value), value)
    expected = {}
    for r in pq.read_table(f"{tables}/forecast_store.parquet").to_pylist():
        hit, value = actual.get((r["entity"], match(r["code"]), r["year"])), r["predicted_cases"]
        if hit and value is not None and not math.isnan(value):
            expected[r["entity"], r["code"], r["year"]] = (value, hit[1])
    rows = analysis_jobs.forecast_accuracy(spark, tables).collect()
    assert {(r.entity, r.code, r.year): (r.predicted_cases, r.actual_cases) for r in rows} == expected
    for r in rows:
        assert r.error == r.predicted_cases - r.actual_cases
        assert r.error_pct == pytest.approx(r.error / r.actual_cases * 100 if r.actual_cases else 0)


def test_a_new_area_reaches_the_report(spark, tables, scratch):
    # a made-up area that only the new file holds, and that grows faster than all others
    rows = [["Newland", "XNL", year, str(1e9 * (year - 2000))] for year in range(2001, 2026)]
    drop = write_file(f"{scratch}/new.csv", ["Entity", "Code", "Year", MEASURE], rows)
    log, seed = f"{tables}/case_messages.parquet", f"{tables}/forecast_store.parquet"
    report = refresh_jobs.file_to_report(spark, drop, log, seed, f"{scratch}/w").orderBy("rank").collect()
    assert len(report) <= 20 and (report[0].entity, report[0].latest_year, report[0].latest_cases) == ("Newland", 2025, 25e9)
    assert report[0].predicted_cases == pytest.approx(26e9)
    # report jobs read what the run has written
    assert report_jobs.top_comparison(spark, tables, warehouse=f"{scratch}/w").orderBy("rank").collect() == report
    panels = {r.panel: r.n_rows for r in report_jobs.report_refresh(spark, tables, f"{scratch}/w").collect()}
    assert panels["top_comparison"] == len(report) and panels["kpi_summary"] == 1 and len(panels) == 8
