"""Independent SQL statements of the warehouse models, for cross-checking.

Each model has a ``<model>.sql`` file beside the operator module that
implements it, written for DuckDB over the raw tables registered as views
under their own names (``purchases``, ``survey``, ``state_codes``,
``census_responses``).  The statements are deliberately written the plain
way (joins before aggregation, correlated-free SQL) rather than mirroring
the Spark plans, so agreement between the two is evidence that the
optimised Spark operators compute the stated result.

``reference_sql(name)`` chains the statement of ``name`` after those of
every model listed before it, as common table expressions.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).resolve().parent

# Models in dependency order, as (model name, folder holding its .sql file).
# Parameterised models use their default parameters.
MODEL_ORDER: tuple[tuple[str, Path], ...] = tuple(
    (name, _HERE) for name in (
        "load_census",
        "normalized_purchases",
        "dedup_purchases",
        "stg_purchases",
        "quarantine_invalid_purchases",
        "stg_survey",
        "census_payloads",
        "stg_state_demographics",
        "orders_enriched",
        "fct_orders",
        "dim_date",
        "dim_user",
        "dim_product",
        "dim_state",
        "dim_state_demographics",
        "mart_sales_by_state",
        "mart_sales_by_category",
        "mart_sales_by_category_monthly",
        "mart_customer_segments",
        "mart_cohort_retention",
        "mart_top_products",
        "mart_revenue_by_income_state",
        "mart_revenue_vs_income",
        "check_not_null",
        "check_unique",
        "check_unique_combination",
        "check_expression",
        "check_accepted_values",
        "customer_lifetime_value",
        "basket_items",
        "basket_pairs",
        "frequent_product_sets",
        "repeat_purchase_rate",
        "category_cross_sell",
        "late_arrival_profile",
        "quality_report",
        "cohort_revenue_retention",
        "category_levels",
        "seasonal_trend",
        "state_income_growth",
    )
) + tuple(
    (name, _HERE / "analytics") for name in (
        "sales_slice",
        "filter_options",
        "sales_kpis",
        "monthly_sales_trend",
        "sales_seasonality",
        "top_states_by_year",
        "yoy_growth",
        "top_products_selected",
        "category_slice",
        "category_totals",
        "top_categories",
        "category_ranking",
        "category_yearly_sales",
        "category_aov",
        "bottom_categories",
        "segment_slice",
        "segment_kpis",
        "aov_by_age",
        "revenue_by_income",
        "orders_by_age",
        "cohort_bounds",
        "cohort_slice",
        "top_cohorts",
        "retention_curves",
        "retention_latest_point",
        "retention_summary",
        "retention_matrix",
        "state_per_capita",
        "income_revenue_fit",
        "income_trendline",
        "national_trend",
        "national_index",
    )
) + tuple(
    (name, _HERE.parent / "sources") for name in (
        "ingest_survey_wave",
        "load_survey_fields",
    )
) + tuple(
    (name, _HERE.parent / "plans") for name in (
        "late_data_restatement",
    )
)


@lru_cache(maxsize=None)
def _statement(name: str) -> str:
    for model, folder in MODEL_ORDER:
        if model == name:
            return (folder / f"{name}.sql").read_text().strip().rstrip(";")
    raise KeyError(name)


def model_names() -> tuple[str, ...]:
    return tuple(name for name, _ in MODEL_ORDER)


def reference_sql(name: str) -> str:
    """A single DuckDB SELECT computing model ``name`` from the raw tables."""
    names = model_names()
    if name not in names:
        raise KeyError(name)
    upstream = names[:names.index(name) + 1]
    ctes = ",\n".join(f"{model} AS (\n{_statement(model)}\n)" for model in upstream)
    return f"WITH {ctes}\nSELECT * FROM {name}"
