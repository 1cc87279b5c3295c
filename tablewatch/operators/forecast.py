"""Volume forecasts with weekly seasonality, so that a normally low-volume Sunday is not flagged as a drop.

Each table's model is fitted on one row per day of the training period, so the window partitions are small.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    desc,
    floor,
    lit,
    map_from_entries,
    median,
    row_number,
    struct,
    try_element_at,
    weekday,
    when,
)

from tablewatch import limits
from tablewatch.functions.clock import Period, explode_days
from tablewatch.operators.loads import daily_volumes
from tablewatch.sources.warehouse import TABLE_KEY

MIN_LEARNING_DAYS = 14
LEVEL_DAYS = 14


def learn_weekly_volumes(daily: DataFrame, training_period: Period) -> DataFrame:
    """Fit ``usual``, a map from weekday to expected row count, for each table with enough history.

    The expected count is a recent level times a weekday factor. Both are medians, so they are robust to outages, spikes
    and earlier level shifts. Weekdays that mostly had no load since the table's first load are excluded.
    """
    table_window = Window.partitionBy(*TABLE_KEY)
    training_days = daily.where(col("dt").between(*training_period)).withColumns(
        {
            "weekday": weekday("dt"),
            "week": floor(datediff(lit(training_period[1]), "dt") / 7),
            "recency": row_number().over(table_window.orderBy(desc("dt"))),
            "days": F.count("*").over(table_window),
        }
    )
    count = col("row_count")
    week_window = Window.partitionBy(*TABLE_KEY, "week")
    weekday_window = Window.partitionBy(*TABLE_KEY, "weekday")
    fitted = (
        training_days.where(col("days") >= MIN_LEARNING_DAYS)
        .withColumn("share", count / median(count).over(week_window))
        .withColumns(
            {
                "factor": median("share").over(weekday_window),
                "loaded": F.count("*").over(weekday_window),
            }
        )
        .withColumns(
            {
                "level": median(
                    when(col("recency") <= LEVEL_DAYS, count / col("factor"))
                ).over(table_window),
                "most_loaded": F.max("loaded").over(table_window),
            }
        )
    )
    regular_weekdays = fitted.where(col("loaded") * 2 >= col("most_loaded"))
    expected_by_weekday = map_from_entries(
        collect_set(struct("weekday", col("level") * col("factor")))
    )
    return regular_weekdays.groupBy(*TABLE_KEY).agg(expected_by_weekday.alias("usual"))


def forecast_volumes(
    loads: DataFrame, training_period: Period, end_date: date
) -> DataFrame:
    """Compare actual volume with the weekday forecast for each day after the training period, through ``end_date``."""
    horizon = (training_period[1] + timedelta(days=1), end_date)
    daily = daily_volumes(loads)
    forecasts = learn_weekly_volumes(daily, training_period).withColumn(
        "dt", explode_days(horizon)
    )
    actual = coalesce("row_count", lit(0))
    expected = coalesce(try_element_at("usual", weekday("dt")), lit(0.0))
    verdict = (
        when(actual < (1 - limits.DROP_FRACTION) * expected, "drop")
        .when(actual > limits.SPIKE_RATIO * expected, "spike")
        .otherwise("steady")
    )
    joined = forecasts.join(
        daily.where(col("dt").between(*horizon)), [*TABLE_KEY, "dt"], "left"
    )
    return joined.select(
        *TABLE_KEY,
        "dt",
        actual.alias("row_count"),
        expected.alias("expected_rows"),
        verdict.alias("verdict")
    )
