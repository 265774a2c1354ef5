"""Daily transaction count forecast using a linear trend with multiplicative day-of-week seasonality.

Only the initial count aggregation reads transactions. All window functions run over one row per day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint

TEST_DAYS = 28
FUTURE_DAYS = 28
HALF_LIFE_DAYS = 120


def forecast_daily_counts(
    curated: DataFrame,
    test_days: int = TEST_DAYS,
    future_days: int = FUTURE_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return `actual` and `forecast` counts for the last `test_days` of data and the following `future_days`.

    The model is trained on all days before the test period, with missing days filled with 0. Sample weights
    decay exponentially with a half-life of `half_life_days`. Outliers are also downweighted by their distance from
    the rolling median for the same weekday (Cauchy weights), so a bulk load can't distort the trend.
    """
    counts = checkpoint(
        curated.groupBy(F.col("transaction_date").alias("forecast_date")).count()
    )
    bounds = counts.agg(
        F.min("forecast_date").alias("first_day"),
        F.max("forecast_date").alias("anchor"),
    ).dropna()
    offsets = F.sequence(
        F.least(F.datediff("first_day", "anchor"), F.lit(1 - test_days)),
        F.lit(future_days),
    )
    calendar = bounds.withColumn("t", F.explode(offsets)).withColumn(
        "forecast_date", F.date_add("anchor", "t")
    )

    t = F.col("t")
    y_train = F.col("seen")
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.weekday("forecast_date"))
    rolling_median = F.percentile("seen", 0.5).over(
        weekday_window.orderBy(t).rowsBetween(-4, 4)
    )
    weight = F.pow(2, t / half_life_days) / (
        1 + F.pow((y_train - F.col("usual")) / (F.col("usual") + 1), 2)
    )
    level = F.try_divide(y_train, "rhythm")
    centred_t = t - F.col("mean_t")
    slope = F.try_divide(
        _weighted_mean(centred_t * level, global_window),
        _weighted_mean(centred_t * centred_t, global_window),
    )
    has_slope = F.count_if(F.col("weight") > 0).over(global_window) > 1
    trend = _weighted_mean(level, global_window) + F.when(has_slope, slope * centred_t)
    forecast = (
        calendar.join(counts, "forecast_date", "left")
        .withColumn("actual", F.when(t <= 0, F.zeroifnull("count")))
        .withColumn("seen", F.when(t <= -test_days, F.col("actual")))
        .withColumn("usual", rolling_median)
        .withColumn("weight", weight)
        .withColumn(
            "rhythm",
            F.coalesce(
                _weighted_mean(y_train, weekday_window),
                _weighted_mean(y_train, global_window),
            ),
        )
        .withColumn("weight", F.when(level.isNotNull(), F.col("weight")))
        .withColumn("mean_t", _weighted_mean(t, global_window))
        .withColumn(
            "forecast",
            F.greatest(F.col("rhythm") * F.coalesce(trend, F.lit(1.0)), F.lit(0.0)),
        )
    )
    return forecast.filter(t > -test_days).select("forecast_date", "actual", "forecast")


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    """Return the weighted mean of `value` over `window`, ignoring rows with a null `weight`."""
    return F.try_divide(
        F.sum(F.col("weight") * value).over(window), F.sum("weight").over(window)
    )
