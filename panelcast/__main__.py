"""Run one job from the command line.

    python -m panelcast JOB --tables DIR [--warehouse DIR] [--csv PATH] [--out PATH]
    spark-submit --py-files panelcast.zip panelcast/__main__.py JOB --tables DIR ...

``--tables`` is the folder holding the stored tables (``<name>.parquet``).
Jobs that write take ``--warehouse`` (default: a fresh folder under
``spark.checkpoint.dir``); reports given one read the tables written there.  CSV jobs read the drop at ``--csv``.  With
``--out`` the result is written there as Parquet, otherwise its first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from panelcast.plans import analysis_jobs, csv_jobs, log_jobs, refresh_jobs, report_jobs, review_jobs, stream_jobs
from panelcast.schemas import table_path
from panelcast.session import apply_recommended_conf

JOBS = {
    **{n: getattr(log_jobs, n) for n in (
        "log_decode", "log_rejects", "series_keys", "series_lookup", "log_history_load",
        "log_forecast", "forecast_upsert", "forecast_full_fit", "forecast_horizons", "series_audit",
        "train_test_assignment", "series_models", "holdout_predictions", "holdout_metrics",
        "series_scorecard")},
    **{n: getattr(report_jobs, n) for n in (
        "forecast_scan", "clean_forecasts", "clean_history", "history_period", "kpi_summary",
        "kpi_labels", "top_forecasts", "latest_observation", "top_comparison", "comparison_labels",
        "forecast_vs_latest", "pivot_latest_year", "map_dataset", "quantile_cap",
        "quantile_cap_approx", "trend_series", "history_with_forecasts", "forecast_histogram",
        "entity_options", "report_refresh")},
    **{n: getattr(review_jobs, n) for n in ("forecast_drift", "series_repeats", "series_revisions", "scorecard_summary")},
    **{n: getattr(stream_jobs, n) for n in ("stream_ingest", "stream_forecast", "stream_current_history", "stream_surge_alerts")},
    **{n: getattr(analysis_jobs, n) for n in (
        "rolling_backtest", "trend_breaks", "forecast_intervals", "best_model_forecast", "spread_patterns",
        "suspect_counts", "forecast_accuracy", "consistent_forecasts")},
}

CSV_JOBS = ("csv_scan", "csv_publish", "csv_publish_changes", "csv_history_load", "csv_to_forecast_table", "file_to_report")


def _run_csv(spark: SparkSession, job: str, args: argparse.Namespace):
    if not args.csv:
        raise SystemExit(f"{job} needs --csv")
    log = args.log or table_path(args.tables, "case_messages")
    root = args.warehouse
    if job == "csv_scan":
        return csv_jobs.csv_scan(spark, args.csv)
    if job in ("csv_publish", "csv_publish_changes"):
        if not root:
            raise SystemExit(f"{job} needs --warehouse for the new log segments")
        return getattr(csv_jobs, job)(spark, args.csv, f"{root}/log", log)
    if job == "csv_history_load":
        if not root:
            raise SystemExit("csv_history_load needs --warehouse for the history table")
        return csv_jobs.csv_history_load(spark, args.csv, f"{root}/history")
    run = refresh_jobs.file_to_report if job == "file_to_report" else csv_jobs.csv_to_forecast_table
    return run(spark, args.csv, log, table_path(args.tables, "forecast_store"), root)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelcast", description="Run one panelcast job.")
    parser.add_argument("job", choices=sorted([*JOBS, *CSV_JOBS]))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--warehouse", help="folder for tables the job writes")
    parser.add_argument("--log", nargs="+", help="folders or files of log records instead of the stored log")
    parser.add_argument("--csv", help="CSV drop for the csv_* jobs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"panelcast-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    if args.job in CSV_JOBS:
        result = _run_csv(spark, args.job, args)
    else:
        fn = JOBS[args.job]
        given = {"warehouse": args.warehouse, "log": args.log}
        kwargs = {name: value for name, value in given.items() if value and name in inspect.signature(fn).parameters}
        result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
