"""Forecasting and price response models over the marts and the fact.

Both models fit one small regression per series with grouped aggregates
(``regr_slope``, ``regr_intercept``, sums of squares), so each series is
reduced to a handful of numbers where it lives and nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.calendar import month_start
from cartograph.operators.star import has_product_code


def monthly_series(sales: DataFrame, series_col: str, value_col: str = "total_revenue",
                   period_col: str = "month_label") -> DataFrame:
    """``(series, month, value)`` with one row per series and month present."""
    return (sales.groupBy(F.col(series_col).alias("series"),
                          month_start(period_col).alias("month"))
            .agg(F.sum(F.col(value_col).cast("double")).alias("value")))


def last_complete_month(dates: DataFrame, date_col: str = "date_key") -> dt.date:
    """The last day of the last month that ``dates`` cover to its end."""
    last = dates.agg(F.max(date_col)).first()[0] or dt.date(1970, 1, 31)
    if (last + dt.timedelta(days=1)).day == 1:
        return last
    return last.replace(day=1) - dt.timedelta(days=1)


def sales_forecast(series: DataFrame, train_end: dt.date, horizon: int = 6,
                   half_life: float = 12.0) -> DataFrame:
    """Forecast each monthly series ``horizon`` months past ``train_end``.

    The model per series is a least-squares trend over all months up to
    ``train_end``, in which a month weighs half as much as one that is
    ``half_life`` months later, times a month-of-year
    seasonal factor (the mean ratio of actual to trend for that calendar
    month, 1 when unseen).  ``lower`` and ``upper`` are the forecast plus or
    minus 1.96 residual standard deviations.  Months are numbered from
    ``train_end`` so the regression stays in small numbers.
    """
    end = F.lit(train_end)
    t = F.months_between(F.col("month"), month_start(end)).cast("int")
    train = (series.filter(F.col("month") <= end)
             .withColumn("t", t).withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life)))
    value, t, w = F.col("value"), F.col("t"), F.col("w")
    sums = train.groupBy("series").agg(
        F.sum(w).alias("w"), F.sum(w * t).alias("wt"), F.sum(w * value).alias("wv"),
        F.sum(w * t * t).alias("wtt"), F.sum(w * t * value).alias("wtv"), F.count("*").alias("points"))
    slope = F.when(F.col("points") > 1, F.try_divide(
        F.col("w") * F.col("wtv") - F.col("wt") * F.col("wv"),
        F.col("w") * F.col("wtt") - F.col("wt") * F.col("wt")))
    trend = (sums.withColumn("slope", slope).withColumn("mean_value", F.col("wv") / F.col("w"))
             .withColumn("intercept", F.col("mean_value") - F.col("slope") * F.col("wt") / F.col("w"))
             .select("series", "slope", "intercept", "mean_value"))
    fitted = (train.join(trend, "series", "inner")
              .withColumn("_trend", F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"),
                                               F.col("mean_value"))))
    seasonal = (fitted.groupBy("series", F.month("month").alias("moy"))
                .agg(F.avg(F.try_divide(F.col("value"), F.col("_trend"))).alias("season")))
    residual = (fitted.withColumn("moy", F.month("month"))
                .join(seasonal, ["series", "moy"], "inner")
                .groupBy("series")
                .agg(F.stddev_samp(F.col("value") - F.col("_trend") * F.col("season"))
                     .alias("resid_sd")))
    future = trend.select("series", "slope", "intercept", "mean_value",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("t"))
    future = future.withColumn("month", F.add_months(month_start(end), F.col("t")))
    return (future.join(seasonal, (future["series"] == seasonal["series"])
                        & (F.month(future["month"]) == seasonal["moy"]), "left")
            .drop(seasonal["series"])
            .join(residual, "series", "left")
            .withColumn("forecast",
                        F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"),
                                   F.col("mean_value")) * F.coalesce(F.col("season"), F.lit(1.0)))
            .select("series", "month", F.col("t").alias("months_ahead"), "forecast",
                    (F.col("forecast") - 1.96 * F.coalesce(F.col("resid_sd"), F.lit(0.0)))
                    .alias("lower"),
                    (F.col("forecast") + 1.96 * F.coalesce(F.col("resid_sd"), F.lit(0.0)))
                    .alias("upper")))


def price_sensitivity(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Price elasticity of quantity per line, per category.

    For each product and unit price the mean quantity per line is taken;
    log quantity is regressed on log price within each product (each
    product's own means removed, so differences between products do not
    pose as price response), and the slopes are pooled per category.  A
    slope of -1 means a 1% higher price goes with 1% fewer units per line.
    ``price_points`` tells how much a slope rests on.  Lines without a
    product code are no product and take no part.
    """
    points = (fact.filter((F.col("unit_price") > 0) & (F.col("quantity") > 0))
              .filter(has_product_code())
              .groupBy("product_key", "unit_price")
              .agg(F.avg("quantity").alias("_qty"), F.count("*").alias("lines"))
              .withColumn("x", F.log(F.col("unit_price").cast("double")))
              .withColumn("y", F.log(F.col("_qty"))))
    by_product = Window.partitionBy("product_key")
    centred = (points
               .withColumn("_n", F.count("*").over(by_product))
               .filter(F.col("_n") >= 2)
               .withColumn("dx", F.col("x") - F.avg("x").over(by_product))
               .withColumn("dy", F.col("y") - F.avg("y").over(by_product)))
    return (centred.join(products.select("product_key", "category"), "product_key", "inner")
            .groupBy("category")
            .agg(F.countDistinct("product_key").alias("products"),
                 F.count("*").alias("price_points"),
                 F.sum("lines").alias("lines"),
                 F.try_divide(F.sum(F.col("dx") * F.col("dy")), F.sum(F.col("dx") * F.col("dx")))
                 .alias("elasticity")))
