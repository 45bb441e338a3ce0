"""Jobs that look into the series of the log: how well they could have been
forecast, how sure their forecasts are, where their trends turn, and which
areas develop alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.cleaning import normalize_code, pct_change, scrub_code
from panelcast.operators import patterns, yearly
from panelcast.operators.intervals import forecast_intervals as intervals_of
from panelcast.operators.keys import join_on_keys
from panelcast.operators.newest import newest_values
from panelcast.operators.suspects import suspect_counts as suspects_of
from panelcast.plans.common import FORECAST_TABLE, LOG_SPEC, TARGET_YEAR, counted_records, log_source, read_decoded
from panelcast.plans.log_jobs import decoded_once
from panelcast.schemas import OBSERVATION_COLUMNS, RECORD_ID, table_path
from panelcast.sources.log import LogSource


def rolling_backtest(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Every observed year of every series, forecast from earlier years only, beside what was observed."""
    return yearly.rolling_backtest(read_decoded(spark, log or log_source(tables_dir)), LOG_SPEC)


def trend_breaks(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """The year in which each area's trend turned, with the slopes before and after."""
    return yearly.trend_breaks(read_decoded(spark, log or log_source(tables_dir)), LOG_SPEC)


def best_model_forecast(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Each area's 2026 forecast by the model that would have predicted its past years best."""
    return yearly.best_model_forecast(read_decoded(spark, log or log_source(tables_dir)), LOG_SPEC, TARGET_YEAR)


def forecast_intervals(
    spark: SparkSession, tables_dir: str, level: float = 0.95, log: LogSource | None = None
) -> DataFrame:
    """Each area's 2026 forecast with the interval that holds the true count with probability ``level``."""
    return intervals_of(read_decoded(spark, log or log_source(tables_dir)), LOG_SPEC, TARGET_YEAR, level)


def spread_patterns(spark: SparkSession, tables_dir: str, k: int = 5, log: LogSource | None = None) -> DataFrame:
    """All areas grouped by the shape of their case curve, whatever their size."""
    return patterns.spread_patterns(read_decoded(spark, log or log_source(tables_dir)), LOG_SPEC, k)


def suspect_counts(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Records whose count strays far from the years around it, such as unit errors, wrong signs or mixed-up areas."""
    records = counted_records(decoded_once(spark, tables_dir, (*RECORD_ID, *OBSERVATION_COLUMNS), log=log))
    found = suspects_of(records, LOG_SPEC)
    return found.select(*RECORD_ID, *OBSERVATION_COLUMNS, "expected_cases", "typical_gap")


def forecast_accuracy(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Stored forecasts of any year beside the counts that the log has brought since.

    The newest count of an area and year is the true one.  Codes match without
    quotes, white space around them and difference of case.  Forecasts without
    a value or not yet observed are absent.
    """
    key = ("entity", "match_code", "year")
    match_code = normalize_code(scrub_code("code"))
    counted = counted_records(read_decoded(spark, log or log_source(tables_dir)))
    actual = newest_values(counted.withColumn("match_code", match_code), key)
    stored = spark.read.parquet(table_path(tables_dir, FORECAST_TABLE)).where("predicted_cases IS NOT NULL AND NOT isnan(predicted_cases)")
    both = join_on_keys(stored.withColumn("match_code", match_code), actual, key)
    return both.select(
        "entity",
        "code",
        "year",
        "predicted_cases",
        F.col("cases").alias("actual_cases"),
        (F.col("predicted_cases") - F.col("cases")).alias("error"),
        pct_change("predicted_cases", "cases").alias("error_pct"),
    )


WORLD_CODE = "XWLD"


def consistent_forecasts(
    spark: SparkSession, tables_dir: str, year: int = TARGET_YEAR, world_code: str = WORLD_CODE
) -> DataFrame:
    """The stored forecasts of the world, its countries and their districts, adjusted so that they add up.

    Countries share out the world's forecast in proportion to their own, and
    districts that of their country.  Where the area above has no forecast, or
    those below it sum to 0, values stay.  A district's code starts with its
    country's three letters and a dot; areas with other codes are absent.
    """
    code = normalize_code(scrub_code("code"))
    level = (
        F.when(code == world_code, F.lit("world"))
        .when(code.rlike("^[A-Z]{3}$"), F.lit("country"))
        .when(code.rlike(r"(?s)^[A-Z]{3}\..+$"), F.lit("district"))
    )
    value = F.col("predicted_cases")
    areas = (
        spark.read.parquet(table_path(tables_dir, FORECAST_TABLE))
        .where((F.col("year") == year) & (value >= 0) & (value < float("inf")) & ~F.isnan(value))
        .select("entity", "code", "predicted_cases", level.alias("level"), F.substring(code, 1, 3).alias("country"))
        .where("level IS NOT NULL")
    )
    # sums per country, and of them the world's, are a row per country
    sums = areas.groupBy("level", "country").agg(F.sum("predicted_cases").alias("total"))
    world = sums.where("level = 'world'").agg(F.sum("total").alias("world"))
    countries = sums.where("level = 'country'")
    factor = F.when((F.col("world").isNotNull()) & (F.col("below") > 0), F.col("world") / F.col("below")).otherwise(F.lit(1.0))
    top = world.crossJoin(countries.agg(F.sum("total").alias("below"))).select(factor.alias("country_factor"))
    districts = sums.where("level = 'district'").select("country", F.col("total").alias("below"))
    shared = countries.select("country", "total").join(districts, "country").select(
        "country", F.when(F.col("below") > 0, F.col("total") / F.col("below")).alias("district_factor")
    )
    joined = areas.crossJoin(F.broadcast(top)).join(shared, "country", "left")
    adjusted = (
        F.when(F.col("level") == "world", value)
        .when(F.col("level") == "country", value * F.col("country_factor"))
        .otherwise(F.when(F.col("district_factor").isNull(), value).otherwise(value * F.col("district_factor") * F.col("country_factor")))
    )
    return joined.select("entity", "code", "level", "predicted_cases", adjusted.alias("adjusted_cases"))
