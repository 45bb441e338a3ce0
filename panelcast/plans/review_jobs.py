"""Review jobs: what a forecast refresh would change, and how much of the
log repeats itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.cleaning import pct_change
from panelcast.operators.forecast import drop_incomplete_keys, key_presence
from panelcast.operators.keys import join_on_keys
from panelcast.plans.common import FORECAST_TABLE, LOG_SPEC, TARGET_YEAR, log_source, read_decoded
from panelcast.plans.log_jobs import FORECAST_KEY, forecasts_of_log, series_scorecard
from panelcast.schemas import table_path


def forecast_drift(spark: SparkSession, tables_dir: str, year: int = TARGET_YEAR) -> DataFrame:
    """Each new forecast of the year against the stored one, before an upsert.

    One row per key in either: ``status`` is ``new`` (no stored row),
    ``changed``, ``unchanged`` (equal doubles) or ``kept`` (stored, not
    refreshed by the log).  Keys compare as the upsert compares them: exact
    text, NULL equal to NULL, stored codes uncleaned.
    """
    new = forecasts_of_log(spark, tables_dir, LOG_SPEC, (year,)).withColumnRenamed("predicted_cases", "new_cases")
    stored = (
        spark.read.parquet(table_path(tables_dir, FORECAST_TABLE))
        .where(F.col("year") == year)
        .select(*FORECAST_KEY, F.col("predicted_cases").alias("stored_cases"), F.lit(True).alias("__stored"))
    )
    both = join_on_keys(new.withColumn("__new", F.lit(True)), stored, FORECAST_KEY, "full")
    status = (
        F.when(F.col("__stored").isNull(), F.lit("new"))
        .when(F.col("__new").isNull(), F.lit("kept"))
        .when(F.col("new_cases").eqNullSafe(F.col("stored_cases")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return both.select(
        *FORECAST_KEY,
        "stored_cases",
        "new_cases",
        (F.col("new_cases") - F.col("stored_cases")).alias("change"),
        pct_change("new_cases", "stored_cases").alias("change_pct"),
        status.alias("status"),
    )


def series_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: records, distinct observations and repeated records.

    A repeat is a record whose (year, cases) equals an earlier record's of
    the same series, as republishing produces; every repeat counts again in
    the fit.  Two partial aggregations: by observation, then by series.
    """
    keys = list(LOG_SPEC.keys)
    decoded = read_decoded(spark, log_source(tables_dir))
    per_obs = decoded.groupBy(*keys, "year", "cases").agg(
        F.count(F.lit(1)).alias("n"), *key_presence(LOG_SPEC)
    )
    per_obs = drop_incomplete_keys(per_obs, LOG_SPEC)
    per_series = per_obs.groupBy(*keys).agg(
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("n").alias("max_copies"),
    )
    return per_series.select(
        *keys,
        "n_records",
        "n_distinct",
        (F.col("n_records") - F.col("n_distinct")).alias("n_repeats"),
        "max_copies",
    )


def series_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and year with a measure: how its published values differ.

    ``n_records`` counts records with a year and a measure, ``n_values``
    their distinct measures; ``first_cases`` and ``last_cases`` are the
    measures of the earliest and latest record by (timestamp, partition,
    offset), and ``min_cases``/``max_cases`` bound them.  Every revision
    counts again in the fit, so a year republished with shifting values
    weighs more than the others.  One partial aggregation keyed by series
    and year.
    """
    keys = list(LOG_SPEC.keys)
    decoded = read_decoded(spark, log_source(tables_dir))
    order = F.struct("timestamp", "partition", "offset")
    cases = F.when(F.col("year").isNotNull(), F.col("cases"))
    per_year = decoded.groupBy(*keys, "year").agg(
        F.count(cases).alias("n_records"),
        F.count_distinct(cases).alias("n_values"),
        F.min_by(cases, F.when(cases.isNotNull(), order)).alias("first_cases"),
        F.max_by(cases, F.when(cases.isNotNull(), order)).alias("last_cases"),
        F.min(cases).alias("min_cases"),
        F.max(cases).alias("max_cases"),
        *key_presence(LOG_SPEC),
    )
    kept = drop_incomplete_keys(per_year, LOG_SPEC).where(
        F.col("year").isNotNull() & (F.col("n_records") > 0)
    )
    return kept.select(
        *keys, "year", "n_records", "n_values", "first_cases", "last_cases", "min_cases", "max_cases"
    )


def scorecard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model quality of one run, per series status.

    One row per status with its series and rows; for fitted series also
    how many had held-out rows, the mean and approximate median RMSE, and
    how many scored a negative R squared (worse than their test mean).
    A single partial aggregation over the scorecard, one row per series.
    """
    card = series_scorecard(spark, tables_dir)
    scored = F.col("n_test") > 0
    return card.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("n_rows").alias("n_rows"),
        F.count_if(scored).alias("n_scored"),
        F.avg("rmse").alias("mean_rmse"),
        F.percentile_approx("rmse", 0.5, 10000).alias("median_rmse"),
        F.count_if(F.col("r2") < 0).alias("n_negative_r2"),
    )
