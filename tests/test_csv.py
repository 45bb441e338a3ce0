import csv
import os

import pytest

from pyspark.sql import functions as F

from panelcast.plans import csv_jobs, log_jobs
from panelcast.plans.common import decode_log
from panelcast.sources.log import read_log
from tests import brute

HEADER = "entity,code,year,incidence_number\n"
# Made-up rows for the test: padded names, NaN text, empty cells,
# quoted commas, Cyrillic, a repeated row and decimal text.
ROWS = [
    "Kelva  ,XKE,2016,412",
    "Kelva  ,XKE,2016,412",
    "Ostmon,NaN,2017,12.37",
    '"Comma, Town",,2018,',
    "Кострома,XAB.1_1,,5",
    ",XZZ,2019,7",
    "World,XWLD,2020,3000000000",
]


LOG_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _drop(scratch):
    path = os.path.join(scratch, "drop.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n".join(ROWS) + "\n")
    return path


def test_csv_scan_keeps_text(spark, scratch):
    rows = [tuple(r) for r in csv_jobs.csv_scan(spark, _drop(scratch)).collect()]
    assert sorted(rows, key=str) == sorted(
        [
            ("Kelva  ", "XKE", 2016, 412.0),
            ("Kelva  ", "XKE", 2016, 412.0),
            ("Ostmon", "NaN", 2017, 12.37),
            ("Comma, Town", None, 2018, None),
            ("Кострома", "XAB.1_1", None, 5.0),
            (None, "XZZ", 2019, 7.0),
            ("World", "XWLD", 2020, 3e9),
        ],
        key=str,
    )


def test_publish_decodes_back(spark, scratch):
    drop = _drop(scratch)
    base_log = f"{scratch}/base"
    spark.createDataFrame([(None, b"{}", "t", 0, 41, None, 0)], LOG_DDL).write.parquet(base_log)
    target = f"{scratch}/log"
    messages = csv_jobs.csv_publish(spark, drop, target, base_log)
    assert messages.columns == ["key", "value"] and messages.count() == len(ROWS)
    assert messages.where(F.col("key").isNotNull()).count() == 0
    records = read_log(spark, f"{target}/segment-*")
    assert records.where(F.col("offset") <= 41).count() == 0
    assert records.select("partition", "offset").distinct().count() == len(ROWS)
    decoded = sorted((tuple(r) for r in decode_log(records).select("entity", "code", "year", "cases").collect()), key=str)
    scanned = csv_jobs.csv_scan(spark, drop).withColumn(
        "code", F.when(~F.col("code").isin("NaN", "nan", ""), F.regexp_replace("code", '"', ""))
    )
    assert decoded == sorted((tuple(r) for r in scanned.collect()), key=str)


def test_history_load_round_trip(spark, scratch):
    drop = _drop(scratch)
    a = csv_jobs.csv_history_load(spark, drop, f"{scratch}/hist")
    b = csv_jobs.csv_history_load(spark, drop, f"{scratch}/hist")
    assert a.columns == ["entity", "code", "year", "incidence_number"]
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.count() == len(ROWS)


def test_csv_refresh_equals_log_plus_rows(spark, sf001, scratch):
    drop = _drop(scratch)
    log = f"{sf001}/case_messages.parquet"
    table = csv_jobs.csv_to_forecast_table(spark, drop, log, f"{sf001}/forecast_store.parquet", f"{scratch}/w")
    world = table.where("entity = 'World' AND code = 'XWLD' AND year = 2026").collect()
    assert len(world) == 1
    only_log = log_jobs.log_forecast(spark, sf001, f"{scratch}/w2").where("entity = 'World' AND code = 'XWLD'").first()
    assert world[0].predicted_cases != only_log.predicted_cases
    # the repeated row passes the two-row gate; one year gives a flat line
    kelva = [r.predicted_cases for r in table.where("entity = 'Kelva  ' AND code = 'XKE'").collect()]
    assert kelva == ([412.0] if brute.is_train(("Kelva  ", "XKE"), 2016) else [])


def test_multi_line_cells(spark, scratch):
    from panelcast.sources.csv import read_observation_csv

    path = os.path.join(scratch, "multi.csv")
    # a made-up row whose quoted name holds a line break
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + '"North\nQuarter",XNQ,2019,5\nKelva,XKE,2020,6\n')
    rows = sorted(tuple(r) for r in read_observation_csv(spark, path, multi_line=True).collect())
    assert rows == [("Kelva", "XKE", 2020, 6.0), ("North\nQuarter", "XNQ", 2019, 5.0)]


def test_standard_quoting_and_line_breaks(spark, scratch):
    path = os.path.join(scratch, "quoted.csv")
    # made-up rows: doubled quotes, a comma and a line break inside cells
    rows = [["entity", "code", "year", "incidence_number"], ['Say "hi", Town', "XAB", "2019", "5"], ["Two\nlines", "XAC", "2020", "6"]]
    with open(path, "w", encoding="utf-8", newline="") as fh:
        csv.writer(fh).writerows(rows)
    got = sorted(tuple(r) for r in csv_jobs.csv_scan(spark, path, multi_line=True).collect())
    assert got == [('Say "hi", Town', "XAB", 2019, 5.0), ("Two\nlines", "XAC", 2020, 6.0)]


def test_files_with_other_column_order_fail(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    for name, text in (("a.csv", "entity,code,year,incidence_number\nA,XAA,2019,5\n"), ("b.csv", "code,entity,year,incidence_number\nXBB,B,2019,5\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        csv_jobs.csv_scan(spark, folder).collect()


def test_second_publish_gets_new_offsets(spark, scratch):
    target = f"{scratch}/twice"
    for _ in range(2):
        csv_jobs.csv_publish(spark, _drop(scratch), target)
    records = read_log(spark, f"{target}/segment-*")
    assert records.select("partition", "offset").distinct().count() == records.count() == 2 * len(ROWS)


def test_long_header_names_by_mapping(spark, scratch):
    path = os.path.join(scratch, "long.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Entity,Code,Year,Number of new cases\nA,XAA,2019,5\n")
    names = {"Entity": "entity", "Code": "code", "Year": "year", "Number of new cases": "cases"}
    assert [tuple(r) for r in csv_jobs.csv_scan(spark, path, names).collect()] == [("A", "XAA", 2019, 5.0)]
