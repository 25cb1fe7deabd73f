"""Monitoring of the published figures: restatements, anomalies and mix drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.calendar import month_start
from cartograph.functions.materialize import materialize
from cartograph.operators import staging as S


def restatement(old: DataFrame, new: DataFrame,
                keys: tuple[str, ...] = ("month_label", "state_name")) -> DataFrame:
    """Cells of the state sales mart whose line count or revenue differ between builds.

    A full outer join on the cell keys; a cell missing from one build has
    NULL figures on that side.
    """
    o = old.select(*[F.col(k).alias(f"_old_{k}") for k in keys],
                   F.col("orders_count").alias("old_orders"),
                   F.col("total_revenue").alias("old_revenue"))
    n = new.select(*[F.col(k).alias(f"_new_{k}") for k in keys],
                   F.col("orders_count").alias("new_orders"),
                   F.col("total_revenue").alias("new_revenue"))
    on = [F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}")) for k in keys]
    joined = o.join(n, on, "full_outer")
    return (joined
            .select(*[F.coalesce(f"_old_{k}", f"_new_{k}").alias(k) for k in keys],
                    "old_orders", "new_orders", "old_revenue", "new_revenue")
            .filter(~F.col("old_orders").eqNullSafe(F.col("new_orders"))
                    | ~F.col("old_revenue").eqNullSafe(F.col("new_revenue"))))


def revenue_anomalies(sales_by_state: DataFrame, history_months: int = 12,
                      min_history: int = 6, threshold: float = 3.0) -> DataFrame:
    """State-months whose revenue deviates from the state's trailing history.

    For each state the baseline is the mean and standard deviation of the
    previous ``history_months`` months present; a month with at least
    ``min_history`` months of history is flagged when its z-score
    exceeds ``threshold`` in absolute value.  Windows are partitioned by
    state, so each task sees one state's months.
    """
    history = (Window.partitionBy("state_name").orderBy("month_label")
               .rowsBetween(-history_months, -1))
    revenue = F.col("total_revenue").cast("double")
    scored = (sales_by_state
              .select("month_label", "state_name", "total_revenue", "orders_count")
              .withColumn("history_months", F.count("*").over(history))
              .withColumn("baseline_mean", F.avg(revenue).over(history))
              .withColumn("baseline_std", F.stddev_samp(revenue).over(history))
              .withColumn("z_score", F.try_divide(revenue - F.col("baseline_mean"),
                                                  F.col("baseline_std"))))
    return scored.withColumn(
        "is_anomaly",
        F.coalesce((F.col("history_months") >= min_history)
                   & (F.abs(F.col("z_score")) > threshold), F.lit(False)))


def _following_months(month: F.Column, months: int) -> F.Column:
    """The ``months`` calendar months after ``month`` (first days)."""
    return F.sequence(F.add_months(month, 1), F.add_months(month, months),
                      F.expr("INTERVAL 1 MONTH"))


def mix_drift(fact: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str,
              label: str, baseline_months: int = 3, alert_psi: float = 0.2,
              floor_share: float = 1e-4) -> DataFrame:
    """Monthly population stability index (PSI) of the line mix over ``label``.

    Each month's share of lines per label value (p) is compared with the
    share over the previous ``baseline_months`` calendar months (q):
    PSI = sum over values of (p - q) * ln(p / q), shares floored at
    ``floor_share``.  A month with PSI above ``alert_psi`` raises an alert
    and ``top_mover`` names the value contributing most.  Baselines are
    formed by offering each month's counts to the months that follow it,
    a fixed fan-out, so the work stays linear in (month, value) cells.
    """
    counts = materialize(
        fact.groupBy(month_start("date_key").alias("month_label"), fact_key)
        .agg(F.count("*").alias("_lines"))
        .join(dimension.select(F.col(dim_key).alias(fact_key), label), fact_key, "inner")
        .groupBy("month_label", label).agg(F.sum("_lines").alias("lines")))
    baseline = (counts
                .select(F.explode(_following_months(F.col("month_label"), baseline_months))
                        .alias("month_label"), label, "lines")
                .groupBy("month_label", label).agg(F.sum("lines").alias("base_lines")))
    cells = counts.join(baseline, ["month_label", label], "full_outer").fillna(
        0, subset=["lines", "base_lines"])
    by_month = Window.partitionBy("month_label")
    p = F.greatest(F.try_divide(F.col("lines"), F.sum("lines").over(by_month)),
                   F.lit(floor_share))
    q = F.greatest(F.try_divide(F.col("base_lines"), F.sum("base_lines").over(by_month)),
                   F.lit(floor_share))
    scored = (cells
              .withColumn("_current", F.sum("lines").over(by_month))
              .withColumn("_history", F.sum("base_lines").over(by_month))
              .filter((F.col("_current") > 0) & (F.col("_history") > 0))
              .withColumn("_contribution", (p - q) * F.log(p / q)))
    return (scored.groupBy("month_label")
            .agg(F.sum("_contribution").alias("psi"),
                 F.max_by(label, F.abs(F.col("_contribution"))).alias("top_mover"),
                 F.max("_current").alias("lines"))
            .select("month_label", F.lit(label).alias("dimension"), "psi",
                    (F.col("psi") > alert_psi).alias("alert"), "top_mover", "lines"))


# Arrival-lag buckets in whole months after the order month, as
# (largest lag in the bucket, label); longer lags fall in the last label.
ARRIVAL_BUCKETS = ((0, "same month"), (1, "1 month"), (3, "2-3 months"), (6, "4-6 months"))
LATEST_BUCKET = "7+ months"


def late_arrival_profile(raw_purchases: DataFrame, min_date, as_of) -> DataFrame:
    """How late staged purchase lines arrived, per order month.

    Each staged line (valid, deduplicated on the purchase key) counts at its
    first load; its lag is the number of calendar months from the order
    month to the load month.  Per (order month, lag bucket): lines,
    revenue, and the bucket's share of the month's lines.  A month whose
    lines keep arriving for months needs a longer restatement window.
    """
    keyed = (S.normalize_purchases(raw_purchases, keep=("loaded_at",))
             .filter(S.valid_purchase(min_date, as_of))
             .groupBy(*S.PURCHASE_KEY).agg(F.min("loaded_at").alias("first_loaded")))
    lag = F.months_between(F.trunc(F.to_date("first_loaded"), "month"),
                           month_start("order_date")).cast("int")
    bucket = F.when(lag <= ARRIVAL_BUCKETS[0][0], F.lit(ARRIVAL_BUCKETS[0][1]))
    for bound, label in ARRIVAL_BUCKETS[1:]:
        bucket = bucket.when(lag <= bound, F.lit(label))
    bucket = bucket.otherwise(F.lit(LATEST_BUCKET))
    per_bucket = (keyed.groupBy(month_start("order_date").alias("order_month"),
                                bucket.alias("lag_bucket"))
                  .agg(F.count("*").alias("lines"),
                       F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(38,2)")
                       .alias("revenue")))
    month = Window.partitionBy("order_month")
    return per_bucket.withColumn("share_of_month",
                                 F.col("lines") / F.sum("lines").over(month))
