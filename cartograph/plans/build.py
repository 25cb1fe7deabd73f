"""The batch build: raw tables to staging, the wide table, the fact and dimensions.

``build_star_schema`` runs the layers in dependency order and writes each
built table once through a :class:`~cartograph.sources.store.TableStore`.
The wide table is stored once and every later model reads the stored copy,
so deduplication and the enrichment joins run once per build instead of
once per mart.  Writing also cuts the lineage: a lost executor recomputes
from the stored table, not from the raw scan.

``star_for`` memoises one build per Spark application and source folder,
so a session that asks for many marts builds the star once.  Builds are
stored under a fingerprint of the raw inputs and a digest of the code that
builds them, so a later application over unchanged inputs and code opens
the completed build instead of rebuilding it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import pkgutil
import re
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.operators import marts as M
from cartograph.operators import staging as S
from cartograph.operators import star as R
from cartograph.session import apply_runtime_conf, shared_dir
from cartograph.sources.census import census_load_problems, load_census
from cartograph.sources.store import TableStore
from cartograph.sources.tables import STAR_INPUTS, RawTables, read_raw_tables


@dataclass
class StarSchema:
    """Stored tables of one build, each re-read from its snapshot."""

    store: TableStore
    raw: RawTables
    min_date: dt.date
    as_of: dt.date
    staged_purchases: DataFrame
    raw_census: DataFrame
    stg_survey: DataFrame
    stg_state_demographics: DataFrame
    state_codes: DataFrame
    orders_enriched: DataFrame
    fct_orders: DataFrame
    dim_date: DataFrame
    dim_user: DataFrame
    dim_product: DataFrame
    dim_state: DataFrame
    dim_state_demographics: DataFrame
    census_problems: DataFrame
    _marts: dict = field(default_factory=dict)

    def stg_purchases(self) -> DataFrame:
        """The stored staged purchase lines."""
        return self.staged_purchases

    def mart(self, name: str) -> DataFrame:
        """A delivery mart by name, aggregated from the star once and stored.

        Dashboard widgets read each mart several times (a slice, its top
        rows, its totals); storing the small aggregate once per build keeps
        every widget from re-aggregating the fact.
        """
        return self.marts((name,))[name]

    def marts(self, names: tuple[str, ...]) -> dict[str, DataFrame]:
        """Several delivery marts by name; those not stored yet are built side by side."""
        missing = {}
        for name in names:
            if name not in self._marts:
                if self.store.exists(name):
                    self._marts[name] = self.store.read(name)
                else:
                    missing[name] = _MART_BUILDERS[name](self)
        self._marts.update(self.store.write_all(missing))
        return {name: self._marts[name] for name in names}


_MART_BUILDERS = {
    "mart_sales_by_state":
        lambda s: M.mart_sales_by_state(s.fct_orders, s.dim_date, s.dim_state),
    "mart_sales_by_category":
        lambda s: M.mart_sales_by_category(s.fct_orders, s.dim_date, s.dim_product),
    "mart_sales_by_category_monthly":
        lambda s: M.mart_sales_by_category(s.fct_orders, s.dim_date, s.dim_product,
                                           grain="month"),
    "mart_customer_segments":
        lambda s: M.mart_customer_segments(s.fct_orders, s.dim_date, s.dim_user),
    "mart_cohort_retention":
        lambda s: M.mart_cohort_retention(s.fct_orders, s.dim_date),
    "mart_top_products":
        lambda s: M.mart_top_products(s.fct_orders, s.dim_product, s.dim_date),
    "mart_revenue_by_income_state":
        lambda s: M.mart_revenue_by_income_state(s.fct_orders, s.dim_user, s.dim_state),
    "mart_revenue_vs_income":
        lambda s: M.mart_revenue_vs_income(s.fct_orders, s.dim_state, s.dim_date,
                                           s.dim_state_demographics),
}

MART_NAMES = tuple(_MART_BUILDERS)


def build_star_schema(raw: RawTables, store: TableStore,
                      min_date: dt.date = S.DEFAULT_MIN_DATE,
                      as_of: dt.date = S.DEFAULT_AS_OF) -> StarSchema:
    """Build and store staged purchases, the wide table, fact and five dimensions.

    Each rebuild writes new snapshots, replacing every table in full; two
    builds over the same input produce the same tables.
    """
    # Files are sorted by date while rows are narrow and shuffled partitions small;
    # sorting the wide table spilled.  It and the fact keep the order of each staged
    # file, so their pages cover narrow date ranges and date filters skip most of them.
    inputs = store.write_all({"raw_census": load_census(raw.census_responses),
                              "stg_purchases": S.stg_purchases(raw.purchases, min_date, as_of)
                              .sortWithinPartitions("order_date")})
    raw_census, staged = inputs["raw_census"], inputs["stg_purchases"]
    stg_survey = S.stg_survey(raw.survey)
    demographics = S.stg_state_demographics(raw_census)
    codes = S.stg_state_codes(raw.state_codes)
    enriched = store.write(R.orders_enriched(staged, stg_survey, codes, demographics), "orders_enriched")
    tables = store.write_all({
        "fct_orders": R.fct_orders(enriched),
        "dim_date": R.dim_date(enriched),
        "dim_user": R.dim_user(enriched),
        "dim_product": R.dim_product(enriched),
        "dim_state": R.dim_state(codes),
        "dim_state_demographics": R.dim_state_demographics(enriched),
    })
    star = StarSchema(
        store=store, raw=raw, min_date=min_date, as_of=as_of,
        staged_purchases=staged,
        raw_census=raw_census,
        stg_survey=stg_survey,
        stg_state_demographics=demographics,
        state_codes=codes,
        orders_enriched=enriched,
        **tables,
        census_problems=census_load_problems(raw.census_responses),
    )
    store.write(store.spark.createDataFrame([(min_date, as_of)], "min_date date, as_of date"),
                BUILD_MARKER)
    return star


BUILD_MARKER = "build_complete"
STORED_STAR_TABLES = ("raw_census", "stg_purchases", "orders_enriched", "fct_orders", "dim_date",
                      "dim_user", "dim_product", "dim_state", "dim_state_demographics")


def open_star_schema(raw: RawTables, store: TableStore, min_date: dt.date,
                     as_of: dt.date) -> StarSchema | None:
    """The completed build in ``store``, or None when there is none.

    A build is complete once its marker table is written, which happens
    after every star table committed.
    """
    if not store.exists(BUILD_MARKER):
        return None
    tables = {name: store.read(name) for name in STORED_STAR_TABLES}
    return StarSchema(
        store=store, raw=raw, min_date=min_date, as_of=as_of,
        staged_purchases=tables["stg_purchases"],
        raw_census=tables["raw_census"],
        stg_survey=S.stg_survey(raw.survey),
        stg_state_demographics=S.stg_state_demographics(tables["raw_census"]),
        state_codes=S.stg_state_codes(raw.state_codes),
        orders_enriched=tables["orders_enriched"],
        fct_orders=tables["fct_orders"],
        dim_date=tables["dim_date"],
        dim_user=tables["dim_user"],
        dim_product=tables["dim_product"],
        dim_state=tables["dim_state"],
        dim_state_demographics=tables["dim_state_demographics"],
        census_problems=census_load_problems(raw.census_responses),
    )


def _code_digest() -> str:
    """Digest of the modules that define the stored star, so new code means a new build."""
    sources = ["plans/build.py", "operators/staging.py", "operators/star.py",
               "operators/marts.py", "sources/census.py", "functions/cleaning.py",
               "functions/calendar.py"]
    digest = hashlib.sha1()
    for name in sources:
        digest.update(pkgutil.get_data("cartograph", name))  # also from a zip
    return digest.hexdigest()[:10]


CODE_DIGEST = _code_digest()


def input_fingerprint(spark: SparkSession, tables_dir: str,
                      names: tuple[str, ...] = STAR_INPUTS) -> str:
    """A digest of the data files of some raw tables: their names, sizes and times.

    The files are listed as a table without reading them, and only a count and
    a checksum reach the driver.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{tables_dir.rstrip('/')}/{name}.parquet")
        if path.getFileSystem(conf).exists(path):
            paths.append(path.toString())
    if not paths:
        return "empty"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.select("path", "length", "modificationTime").agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")))
    return hashlib.sha1(repr(tuple(found.first())).encode()).hexdigest()[:16]


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """Warehouse folder for tables built from ``tables_dir`` under the shared folder."""
    tail = re.sub(r"[^A-Za-z0-9]+", "_", tables_dir.rstrip("/").rsplit("/", 1)[-1]) or "tables"
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/cartograph/{tail}-{digest}"


_BUILDS: dict[tuple, StarSchema] = {}
_STORES: dict[tuple, TableStore] = {}
_LOCK = threading.RLock()


def store_for(spark: SparkSession, tables_dir: str) -> TableStore:
    """The warehouse store of tables built from ``tables_dir`` (one per application)."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    with _LOCK:
        if key not in _STORES:
            apply_runtime_conf(spark)
            _STORES[key] = TableStore(spark, warehouse_root(spark, tables_dir))
        return _STORES[key]


def star_for(spark: SparkSession, tables_dir: str,
             min_date: dt.date = S.DEFAULT_MIN_DATE,
             as_of: dt.date = S.DEFAULT_AS_OF, rebuild: bool = False) -> StarSchema:
    """The star built from the raw tables of ``tables_dir``.

    Readers get the build of this application for the inputs as they are now,
    else the completed build stored for them, else a new build.
    ``rebuild=True`` always builds anew, replacing every table with new
    snapshots.
    """
    fingerprint = input_fingerprint(spark, tables_dir)
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), fingerprint, min_date, as_of)
    with _LOCK:
        if rebuild or key not in _BUILDS:
            apply_runtime_conf(spark)
            raw = read_raw_tables(spark, tables_dir)
            store = TableStore(spark, f"{warehouse_root(spark, tables_dir)}/star-{fingerprint}-"
                                      f"{CODE_DIGEST}-{min_date:%Y%m%d}-{as_of:%Y%m%d}")
            existing = None if rebuild else open_star_schema(raw, store, min_date, as_of)
            _BUILDS[key] = existing or build_star_schema(raw, store, min_date, as_of)
        return _BUILDS[key]
