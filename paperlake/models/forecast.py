"""Monthly volume forecasts: a linear trend per category, multiplied by a shared seasonal factor.

A single category has too few papers per month to estimate seasonality. Seasonal factors are
therefore computed from the total volume, as each calendar month's ratio to the overall trend.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    month,
    regr_avgx,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    when,
)

from paperlake.analytics.categories import count_monthly_papers
from paperlake.functions.times import format_year_month, calendar_months_between
from paperlake.workspace import materialize


def forecast_volumes(
    papers: DataFrame,
    first_month: date = date(2021, 1, 1),
    training_months: int = 33,
    horizon: int = 3,
) -> DataFrame:
    """Fit on `training_months` months; return forecasts and actuals for the next `horizon`."""
    last_step = training_months + horizon - 1
    is_training = col("step") < training_months
    series_df = materialize(
        count_monthly_papers(papers)
        .withColumn("step", calendar_months_between(lit(first_month), "month"))
        .filter(col("step").between(0, last_step))
        .groupBy("primary_category")
        .agg(
            map_from_entries(collect_list(struct("step", "paper_count"))).alias(
                "counts"
            ),
            bool_or(is_training).alias("has_history"),
        )
        .filter("has_history")
        .withColumn("step", explode(sequence(lit(0), lit(last_step))))
        .select(
            "primary_category",
            "step",
            add_months(lit(first_month), "step").alias("month"),
            coalesce(try_element_at("counts", "step"), lit(0)).alias("actual_count"),
        )
    ).withColumn("month_no", month("month"))

    seasonal_factor = coalesce("season", lit(1.0))
    deseasonalized_count = when(is_training, col("actual_count") / seasonal_factor)
    category_window = Window.partitionBy("primary_category")
    trend = _fit_linear_trend(
        deseasonalized_count, lambda aggregate: aggregate.over(category_window)
    )
    # Safe to broadcast: at most twelve rows.
    seasonal_factors_df = broadcast(
        _compute_seasonal_factors(series_df.filter(is_training))
    )
    return (
        series_df.join(seasonal_factors_df, "month_no", "left")
        .withColumn("forecast_count", greatest(trend, lit(0.0)) * seasonal_factor)
        .filter(~is_training)
        .withColumn("year_month", format_year_month(col("month")))
        .select("primary_category", "year_month", "actual_count", "forecast_count")
    )


def _compute_seasonal_factors(train_df: DataFrame) -> DataFrame:
    """Return each calendar month's ratio of total volume to its trend, clamped to [0.5, 2]."""
    totals_df = train_df.groupBy("step", "month_no").agg(
        F.sum("actual_count").alias("total")
    )
    trend = _fit_linear_trend(
        col("total"), lambda aggregate: totals_df.agg(aggregate).scalar()
    )
    ratio = when(F.sum("expected") > 0, F.sum("total") / F.sum("expected")).otherwise(
        1.0
    )
    seasonal_factor = least(greatest(ratio, lit(0.5)), lit(2.0))
    return (
        totals_df.withColumn("expected", trend)
        .groupBy("month_no")
        .agg(seasonal_factor.alias("season"))
    )


def _fit_linear_trend(
    values: Column, over_series: Callable[[Column], Column]
) -> Column:
    """Evaluate the series' least-squares line at each row's step. A single value gives slope 0."""
    slope = coalesce(over_series(regr_slope(values, "step")), lit(0.0))
    mean_step = over_series(regr_avgx(values, "step"))
    return over_series(avg(values)) + slope * (col("step") - mean_step)
