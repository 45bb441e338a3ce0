from panelcast.__main__ import JOBS, main
from panelcast.plans.common import forecast_table


def test_cli_writes_a_job_result(spark, sf001, scratch):
    assert main(["top_forecasts", "--tables", sf001, "--out", f"{scratch}/top"]) == 0
    top = spark.read.parquet(f"{scratch}/top")
    assert top.count() == 20 and top.columns[:2] == ["rank", "entity"]


def test_cli_passes_the_warehouse(spark, sf001, scratch):
    assert main(["forecast_upsert", "--tables", sf001, "--warehouse", f"{scratch}/w", "--out", f"{scratch}/f"]) == 0
    table = forecast_table(spark, f"{scratch}/w/forecasts", f"{sf001}/forecast_store.parquet")
    assert spark.read.parquet(f"{scratch}/f").count() == table.read().count()
    # a report reads the tables that the job has just written
    assert main(["kpi_summary", "--tables", sf001, "--warehouse", f"{scratch}/w", "--out", f"{scratch}/kpi"]) == 0
    assert spark.read.parquet(f"{scratch}/kpi").count() == 1


def test_cli_reads_another_log(spark, sf001, scratch):
    first = spark.read.parquet(f"{sf001}/case_messages.parquet").limit(5)
    first.write.parquet(f"{scratch}/log")
    assert main(["log_decode", "--tables", sf001, "--log", f"{scratch}/log", "--out", f"{scratch}/d"]) == 0
    assert spark.read.parquet(f"{scratch}/d").count() == 5


def test_cli_knows_every_job():
    assert {"log_forecast", "series_scorecard", "map_dataset", "stream_forecast", "series_revisions", "trend_breaks", "stream_current_history"} <= set(JOBS)
