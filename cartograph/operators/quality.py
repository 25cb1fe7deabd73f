"""Declarative data-quality assertions.

Each check returns its violations as a DataFrame and passes when that is
empty.  ``quality_report`` runs a whole suite with few passes over the
data: all row-level checks of one table (not-null, predicates) are folded
into a single aggregate, and each key check is one grouped count, so the
cost is one scan per table plus one shuffle per declared key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted two-digit state FIPS codes: 01 to 56 except the five codes
# never assigned to a state (03, 07, 14, 43, 52), plus 72 (Puerto Rico).
_UNASSIGNED_FIPS = (3, 7, 14, 43, 52)
ACCEPTED_STATE_FIPS = tuple(f"{code:02d}" for code in range(1, 57)
                            if code not in _UNASSIGNED_FIPS) + ("72",)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty text is not NULL)."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found in more than one row, with counts."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count("*").alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_unique_combination(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Column-value tuples found in more than one row (NULLs group together)."""
    return (df.groupBy(*columns).agg(F.count("*").alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL result passes."""
    condition = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~F.coalesce(condition, F.lit(True)))


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Values of ``column`` outside ``values``, with counts; NULL passes."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count("*").alias("occurrences")))


@dataclass(frozen=True)
class Assertion:
    """One declared check: ``kind`` is not_null, unique, unique_combination,
    expression or accepted_values."""

    model: str
    kind: str
    columns: tuple[str, ...]
    expression: str | None = None
    values: tuple[str, ...] | None = None

    @property
    def label(self) -> str:
        return self.expression if self.kind == "expression" else ", ".join(self.columns)


def _not_null(model: str, *columns: str) -> list[Assertion]:
    return [Assertion(model, "not_null", (c,)) for c in columns]


# The declared suite over staging, star and marts.
WAREHOUSE_ASSERTIONS: tuple[Assertion, ...] = tuple(
    _not_null("stg_purchases", "survey_responseid", "order_date")
    + [Assertion("stg_purchases", "unique_combination",
                 ("survey_responseid", "order_date", "state", "unit_price", "quantity",
                  "product_code")),
       Assertion("stg_purchases", "expression", ("unit_price",), "unit_price > 0"),
       Assertion("stg_purchases", "expression", ("quantity",), "quantity > 0")]
    + _not_null("stg_survey", "survey_responseid")
    + [Assertion("stg_survey", "unique", ("survey_responseid",))]
    + _not_null("stg_state_demographics", "survey_year", "state_name",
                "median_household_income", "total_population", "state_fips")
    + [Assertion("stg_state_demographics", "unique_combination", ("survey_year", "state_fips")),
       Assertion("stg_state_demographics", "expression", ("median_household_income",),
                 "median_household_income >= 0"),
       Assertion("stg_state_demographics", "expression", ("total_population",),
                 "total_population > 0"),
       Assertion("stg_state_demographics", "accepted_values", ("state_fips",),
                 values=ACCEPTED_STATE_FIPS)]
    + _not_null("stg_state_codes", "postal_code", "state_fips")
    + [Assertion("stg_state_codes", "unique", ("postal_code",))]
    + _not_null("orders_enriched", "age_group")
    + _not_null("fct_orders", "user_key", "date_key", "state_key", "product_key")
    + _not_null("dim_date", "date_key") + [Assertion("dim_date", "unique", ("date_key",))]
    + _not_null("dim_user", "user_key") + [Assertion("dim_user", "unique", ("user_key",))]
    + _not_null("dim_product", "product_key")
    + [Assertion("dim_product", "unique", ("product_key",))]
    + _not_null("dim_state", "state_postal", "state_fips")
    + [Assertion("dim_state", "unique", ("state_postal",))]
    + _not_null("mart_sales_by_state", "month", "year", "state_name")
    + [Assertion("mart_sales_by_state", "unique_combination", ("month", "year", "state_name"))]
    + _not_null("mart_sales_by_category", "month", "year", "category")
    + [Assertion("mart_sales_by_category", "unique_combination", ("month", "year", "category"))]
    + _not_null("mart_customer_segments", "age_group", "income_bracket")
    + _not_null("mart_cohort_retention", "cohort_month", "active_users", "cohort_size")
    + _not_null("mart_top_products", "product_key")
    + _not_null("mart_revenue_by_income_state", "income_bracket", "state_key")
)

REPORT_SCHEMA = "model string, check string, columns string, failures bigint"


def _row_check(assertion: Assertion) -> Column:
    """Count of violating rows for row-level checks, as one aggregate expression."""
    if assertion.kind == "not_null":
        return F.count_if(F.col(assertion.columns[0]).isNull())
    return F.count_if(~F.coalesce(F.expr(assertion.expression), F.lit(True)))


def _grouped_check(df: DataFrame, assertion: Assertion) -> DataFrame:
    if assertion.kind == "unique":
        violations = check_unique(df, assertion.columns[0])
    elif assertion.kind == "unique_combination":
        violations = check_unique_combination(df, assertion.columns)
    elif assertion.kind == "accepted_values":
        violations = check_accepted_values(df, assertion.columns[0], assertion.values or ())
    else:
        raise ValueError(f"unknown check kind {assertion.kind!r}")
    return violations.agg(F.count("*").alias("failures")).select(
        F.lit(assertion.model).alias("model"), F.lit(assertion.kind).alias("check"),
        F.lit(assertion.label).alias("columns"), "failures")


def quality_report(frames: Mapping[str, DataFrame],
                   assertions: Iterable[Assertion] = WAREHOUSE_ASSERTIONS) -> DataFrame:
    """One row per assertion: ``(model, check, columns, failures, passed)``.

    ``failures`` counts what the check returns: violating rows for not-null
    and predicate checks, repeated keys or outside values for key and
    domain checks.  Assertions on models missing from ``frames`` are skipped.
    """
    assertions = [a for a in assertions if a.model in frames]
    parts: list[DataFrame] = []
    by_model: dict[str, list[Assertion]] = {}
    for assertion in assertions:
        if assertion.kind in ("not_null", "expression"):
            by_model.setdefault(assertion.model, []).append(assertion)
        else:
            parts.append(_grouped_check(frames[assertion.model], assertion))
    for model, row_checks in by_model.items():
        counts = frames[model].agg(*[_row_check(a).alias(f"c{i}")
                                     for i, a in enumerate(row_checks)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(a.kind).alias("check"), F.lit(a.label).alias("columns"),
                     F.col(f"c{i}").cast("bigint").alias("failures"))
            for i, a in enumerate(row_checks)]))
        parts.append(counts.select(F.lit(model).alias("model"), stacked.alias("r"))
                     .select("model", "r.check", "r.columns", "r.failures"))
    if not parts:
        raise ValueError("no assertion applies to the given frames")
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)
