"""Keeping the delivery marts current as purchase files and survey waves land.

The marts are computed from totals at a finer grain, such as the lines and revenue of
each buyer and month.  Totals can be added to and taken from.  A refresh finds the
staged lines that new files can change: those of the same buyer and day as a new
line, and all lines of buyers with new survey answers.  It takes their old version
from the totals and adds the new one, so all other purchases stay unread by it.

Each refresh stores its totals, rows and rejects under a number of its own and, last,
the list of files it took in.  A refresh that stopped before has no such list and
counts for nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartograph.functions.calendar import month_start
from cartograph.functions.joins import broadcast_if_small
from cartograph.functions.materialize import materialize
from cartograph.operators import marts as M
from cartograph.operators import staging as S
from cartograph.operators import star as R
from cartograph.plans.build import StarSchema
from cartograph.schemas import SURVEY_COLUMNS
from cartograph.sources.landing import (
    parsed_purchase_drops,
    parsed_survey_wave,
    rejected_records,
    valid_rows,
)

_FOLDER = "mart_refresh"
_KINDS = ("purchases_", "survey_wave")
_USER = ("age_group", "is_hispanic", "race", "education", "income_bracket", "gender", "sexual_orientation",
         "user_state_name", "accounts_shared_cat", "household_size_cat", "purchase_frequency")
_CENSUS = ("final_fips", "final_state_name", "order_year", "median_household_income", "total_population")

# The keys of each table of totals, as columns of the enriched lines.
TOTALS: dict[str, dict[str, Callable[[], Column]]] = {
    "state_months": {"state_key": lambda: F.coalesce("final_fips", F.lit(R.UNKNOWN_STATE_KEY)),
                     "month_label": lambda: month_start("order_date")},
    "product_days": {"product_key": lambda: F.col("product_key"), "order_date": lambda: F.col("order_date")},
    "product_titles": {c: (lambda c=c: F.col(c)) for c in ("product_key", "title", "category")},
    "buyer_months": {"user_key": lambda: F.col("survey_responseid"),
                     "activity_month": lambda: month_start("order_date")},
    "buyer_states": {"user_key": lambda: F.col("survey_responseid"),
                     "state_key": lambda: F.coalesce("final_fips", F.lit(R.UNKNOWN_STATE_KEY))},
    "buyers": {c: (lambda c=c: F.col(c)) for c in ("survey_responseid", *_USER)},
    "census": {c: (lambda c=c: F.col(c)) for c in _CENSUS},
}


def totals(enriched: DataFrame, name: str, sign: int = 1) -> DataFrame:
    """Lines, units and revenue of the enriched lines for each key of table ``name``."""
    return enriched.groupBy(*[key().alias(c) for c, key in TOTALS[name].items()]).agg(
        (sign * F.count("*")).alias("lines"), (sign * F.sum("quantity")).cast("bigint").alias("units"),
        (sign * F.sum("order_value")).cast("decimal(38,2)").alias("revenue"))


def merged(parts: list[DataFrame], name: str) -> DataFrame:
    """The sum of several tables of totals, without keys that have no lines left."""
    return (reduce(DataFrame.unionByName, parts).groupBy(*TOTALS[name]).agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue")).filter("lines != 0"))


def marts_from_totals(tables: dict[str, DataFrame], states: DataFrame) -> dict[str, DataFrame]:
    """The seven delivery marts."""
    dates = R.dim_date(tables["product_days"])
    users, products = R.dim_user(tables["buyers"]), R.most_frequent_titles(tables["product_titles"])
    days = tables["product_days"].withColumnRenamed("order_date", "month")

    def by_year(table: str, key: str, date: str) -> DataFrame:
        return tables[table].groupBy(key, F.year(date).alias("year")).agg(
            *[F.sum(c).alias(c) for c in ("lines", "units", "revenue")])

    per_product = by_year("product_days", "product_key", "order_date").select(
        "product_key", "year", F.col("units").alias("total_quantity"),
        F.col("revenue").cast("decimal(38,2)").alias("total_revenue"))
    return {
        "mart_sales_by_state": M.state_sales(tables["state_months"], states),
        "mart_sales_by_category": M.category_sales(days, products),
        "mart_customer_segments": M.customer_segments(by_year("buyer_months", "user_key", "activity_month"), users),
        "mart_cohort_retention": M.cohort_retention(tables["buyer_months"].select("user_key", "activity_month"), dates),
        "mart_top_products": M.top_products(per_product, products),
        "mart_revenue_by_income_state": M.revenue_by_income_state(tables["buyer_states"], users, states),
        "mart_revenue_vs_income": M.revenue_vs_income(
            by_year("state_months", "state_key", "month_label"), states, R.dim_state_demographics(tables["census"])),
    }


def touched_lines(before: DataFrame, added: DataFrame, asked: DataFrame) -> DataFrame:
    """The lines that may change: of a buyer and day with new lines, or of a buyer with new answers.

    A line for which both hold comes twice.  New lines fall on few days and few buyers
    answer again, so most lines are passed over where they are read, without a shuffle.
    """
    days = added.select("survey_responseid", "order_date").distinct()
    same_day = before.join(broadcast_if_small(days.select("order_date").distinct()), "order_date", "left_semi").join(
        days, ["survey_responseid", "order_date"], "left_semi")
    return same_day.unionByName(before.join(broadcast_if_small(asked), "survey_responseid", "left_semi"))


class MartRefresh:
    """The refreshes of one star build, kept in its store."""

    def __init__(self, star: StarSchema) -> None:
        self.star, self.store = star, star.store

    def _done(self) -> list[int]:
        return sorted(int(n) for n in self.store.members(_FOLDER) if self.store.exists(f"{_FOLDER}/{n}/files"))

    def _read(self, number: int, name: str) -> DataFrame:
        return self.store.read(f"{_FOLDER}/{number}/{name}")

    def _write(self, df: DataFrame, number: int, name: str) -> DataFrame:
        return self.store.write(df, f"{_FOLDER}/{number}/{name}")

    def _write_all(self, tables: dict[str, DataFrame], number: int) -> dict[str, DataFrame]:
        written = self.store.write_all({f"{_FOLDER}/{number}/{name}": df for name, df in tables.items()})
        return dict(zip(tables, written.values(), strict=True))

    def _all(self, name: str, numbers: list[int]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self._read(n, name) for n in numbers])

    def start(self) -> None:
        """Store the totals of the build itself as refresh 0."""
        self._write_all({
            **{name: totals(self.star.orders_enriched, name) for name in TOTALS},
            "purchases": self.star.staged_purchases.select(*S.NORMALIZED_PURCHASE_COLUMNS).limit(0),
            "survey": self.star.raw.survey.select(*SURVEY_COLUMNS).limit(0)}, 0)
        self._write(self.store.spark.createDataFrame([], "file_name string"), 0, "files")

    def take_in(self, lines: DataFrame) -> dict[str, DataFrame]:
        """Bring the marts up to date with all files of ``lines`` and return them."""
        if not self._done():
            self.start()
        done = self._done()
        kind = F.col("file_name").startswith(_KINDS[0]) | F.col("file_name").startswith(_KINDS[1])
        new = lines.filter(kind).join(self._all("files", done), "file_name", "left_anti")
        files = materialize(new.select("file_name").distinct())
        if not files.isEmpty():
            self._refresh(new, files, done)
            done = self._done()
        tables = {name: self._read(done[-1], name) for name in TOTALS}
        return self._write_all(marts_from_totals(tables, self.star.dim_state), done[-1])

    def _refresh(self, lines: DataFrame, files: DataFrame, done: list[int]) -> None:
        number, star = done[-1] + 1, self.star
        purchases, survey = materialize(parsed_purchase_drops(lines)), materialize(parsed_survey_wave(lines))
        self._write(rejected_records(purchases).union(rejected_records(survey)), number, "quarantine")
        staged = S.normalize_purchases(valid_rows(purchases)).filter(S.valid_purchase(star.min_date, star.as_of))
        added = self._write(S.collapse_repeats(staged).select(*S.NORMALIZED_PURCHASE_COLUMNS), number, "purchases")
        answers = self._write(valid_rows(survey).select(*SURVEY_COLUMNS), number, "survey")

        before = star.staged_purchases.select(*added.columns).unionByName(self._all("purchases", done))
        touched = touched_lines(before, added, S.stg_survey(answers).select("survey_responseid").distinct())
        old = materialize(S.collapse_repeats(touched).select(*added.columns))
        now = S.collapse_repeats(old.unionByName(added))
        known = star.raw.survey.select(*SURVEY_COLUMNS).unionByName(self._all("survey", done))
        taken, given = self._enriched(old, known), self._enriched(now, known.unionByName(answers))
        self._write_all({name: merged([self._read(done[-1], name), totals(taken, name, -1), totals(given, name)], name)
                         for name in TOTALS}, number)
        self._write(files, number, "files")

    def _enriched(self, lines: DataFrame, survey: DataFrame) -> DataFrame:
        staged = S.add_order_calendar(lines).select(*S.STAGED_PURCHASE_COLUMNS)
        return materialize(R.orders_enriched(staged, S.stg_survey(survey), self.star.state_codes,
                                             self.star.stg_state_demographics))


def changed_rows(before: DataFrame, after: DataFrame) -> tuple[int, int, int]:
    """Rows of ``after``, rows that only it has, and rows that only ``before`` has."""
    sides = after.withColumn("side", F.lit(1)).unionByName(before.withColumn("side", F.lit(-1)))
    counts = sides.groupBy(*after.columns).agg(F.sum("side").alias("more"), F.count_if(F.col("side") == 1).alias("n"))
    row = counts.agg(F.sum("n"), F.sum(F.greatest("more", F.lit(0))), F.sum(F.greatest(-F.col("more"), F.lit(0)))).first()
    return tuple(n or 0 for n in row)


def refresh_marts(star: StarSchema, lines: DataFrame) -> DataFrame:
    """Take in all landed files; per mart its rows and how many came and went since the build."""
    after = MartRefresh(star).take_in(lines)
    before = star.marts(tuple(after))
    with ThreadPoolExecutor(len(after)) as pool:
        found = [(name, *counts) for name, counts in zip(after, pool.map(
            changed_rows, before.values(), after.values()), strict=True)]
    return star.store.spark.createDataFrame(
        found, "mart string, row_count long, added_rows long, removed_rows long")
