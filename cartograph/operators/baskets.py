"""Basket analysis: product pairs and frequent product sets in same-day baskets.

A basket is the set of distinct products of one buyer on one day.  A set can
only be frequent when every subset is (the Apriori principle), so products
below the support threshold are removed before any pair is formed, and
triples are formed only of products that are each frequent with the first.

A single basket can be very large (a shared household account buying
hundreds of products in a day), and its pairs and triples grow with the
square and the cube of its size.  They are therefore never stored as rows.
Products are ranked from the most to the least frequent and dealt into blocks
of about ``BLOCK_SIZE``.  The task of a block gets every basket that holds one
of its products, and counts for each product the pairs and triples that it
forms with more frequent ones, as products of basket-by-product matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions.joins import broadcast_if_small
from cartograph.functions.materialize import materialize

BLOCK_SIZE = 256
# Rows and columns of the matrices that are multiplied at a time.
_ROWS, _COLUMNS = 16_384, 256
_SETS = "a long, b long, c long, basket_count long"


def baskets(fact: DataFrame) -> DataFrame:
    """Distinct ``(basket, product_key)`` with basket = (user_key, date_key)."""
    return (fact.select("user_key", "date_key", "product_key").distinct()
            .withColumn("basket", F.struct("user_key", "date_key"))
            .select("basket", "user_key", "date_key", "product_key"))


def item_support(basket_items: DataFrame) -> DataFrame:
    """Number of baskets containing each product."""
    return basket_items.groupBy("product_key").agg(F.count("*").alias("support"))


def _ranked(support: DataFrame, min_support: int) -> DataFrame:
    """Frequent products with ``id``, smaller for products in more baskets."""
    return materialize(support.filter(F.col("support") >= min_support)
                       .orderBy(F.desc("support"), "product_key")
                       .withColumn("id", F.monotonically_increasing_id()))


def _shared_baskets(rows: np.ndarray, columns: np.ndarray, n_rows: int,
                    n_columns: int) -> Iterator[tuple[int, np.ndarray]]:
    """Baskets that hold two products, for blocks of first products.

    ``rows`` and ``columns`` are the baskets, in order, and their products.
    """
    bounds = np.searchsorted(rows, np.arange(0, n_rows + _ROWS, _ROWS))
    for low in range(0, n_columns, _COLUMNS):
        shared = np.zeros((min(_COLUMNS, n_columns - low), n_columns - low), np.int64)
        for i, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            held = np.zeros((min(_ROWS, n_rows - i * _ROWS), n_columns - low), np.float32)
            inside = columns[first:last] >= low
            held[rows[first:last][inside] - i * _ROWS, columns[first:last][inside] - low] = 1
            shared += (held[:, :_COLUMNS].T @ held).astype(np.int64)
        yield low, shared


def _count_block(items: pa.ListArray, block: int, blocks: int, min_support: int,
                 max_size: int) -> Iterator[pa.RecordBatch]:
    """Frequent pairs and triples whose least frequent product is in ``block``."""
    ids = items.flatten().to_numpy()
    starts = np.concatenate([[0], np.cumsum(items.value_lengths().to_numpy())])
    places = np.flatnonzero(ids % blocks == block)
    places = places[np.argsort(ids[places], kind="stable")]
    found, first = np.unique(ids[places], return_index=True)
    for a, place in zip(found.tolist(), np.split(places, first[1:]), strict=True):
        # The products before ``a`` in its baskets are the more frequent ones.
        begin = starts[np.searchsorted(starts, place, "right") - 1]
        sizes = place - begin
        rows = np.repeat(np.arange(len(place)), sizes)
        others = ids[np.arange(len(rows)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)]
        partners, column, count = np.unique(others, return_inverse=True, return_counts=True)
        frequent = count >= min_support
        partners, count = partners[frequent], count[frequent]
        yield _sets(a, partners, None, count)
        if max_size > 2 and len(partners) > 1:
            kept = frequent[column]
            rows, column = rows[kept], (np.cumsum(frequent) - 1)[column[kept]]
            for low, shared in _shared_baskets(rows, column, len(place), len(partners)):
                b, c = np.nonzero(np.triu(shared >= min_support, 1))
                yield _sets(a, partners[low + b], partners[low + c], shared[b, c])


def _sets(a: int, b: np.ndarray, c: np.ndarray | None, count: np.ndarray) -> pa.RecordBatch:
    third = pa.nulls(len(b), pa.int64()) if c is None else pa.array(c, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(b), a), pa.int64()), pa.array(b, pa.int64()), third,
                                       pa.array(count, pa.int64())], ["a", "b", "c", "basket_count"])


def _frequent_sets(basket_items: DataFrame, support: DataFrame, min_support: int, max_size: int,
                   block_size: int) -> DataFrame:
    """Pairs and, with a ``max_size`` of 3, triples of products in enough baskets.

    Returns ``items`` (sorted by code point) and ``basket_count``.
    """
    ranked = _ranked(support, min_support)
    blocks = max(1, -(-ranked.count() // block_size))
    names = broadcast_if_small(ranked.select("id", "product_key"))
    filled = (basket_items.join(names, "product_key")
              .groupBy("user_key", "date_key").agg(F.sort_array(F.collect_list("id")).alias("items"))
              .filter(F.size("items") > 1))
    dealt = filled.select("items", F.explode(F.array_distinct(
        F.transform("items", lambda i: i % blocks))).alias("block"))
    # A block needs a basket up to the last, least frequent product of the block.
    last = F.element_at(F.filter("items", lambda i: i % blocks == F.col("block")), -1)
    needed = (dealt.withColumn("items", F.slice("items", 1, F.array_position("items", last).cast("int")))
              .filter(F.size("items") > 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        yield from _count_block(table["items"].combine_chunks(), table["block"][0].as_py(), blocks,
                                min_support, max_size)

    sets = needed.groupBy("block").applyInArrow(count, _SETS)
    for column in ("a", "b", "c"):
        sets = sets.join(names.select(F.col("id").alias(column), F.col("product_key").alias(f"_{column}")),
                         column, "left")
    return sets.select(F.array_sort(F.array_compact(F.array("_a", "_b", "_c"))).alias("items"), "basket_count")


def basket_pairs(fact: DataFrame, min_support: int = 50,
                 block_size: int = BLOCK_SIZE) -> DataFrame:
    """Product pairs bought together in at least ``min_support`` same-day baskets.

    Returns ``product_a, product_b, basket_count, baskets_a, baskets_b,
    total_baskets``; the single-product counts include every basket.
    """
    items = materialize(baskets(fact))
    support = materialize(item_support(items))
    pairs = (_frequent_sets(items, support, min_support, 2, block_size)
             .select(F.get("items", 0).alias("product_a"), F.get("items", 1).alias("product_b"), "basket_count"))
    # The basket total is one number: a scalar subquery, evaluated once.
    total = items.select("basket").distinct().agg(F.count("*")).scalar()
    return (pairs
            .join(support.select(F.col("product_key").alias("product_a"),
                                 F.col("support").alias("baskets_a")), "product_a", "inner")
            .join(support.select(F.col("product_key").alias("product_b"),
                                 F.col("support").alias("baskets_b")), "product_b", "inner")
            .select("product_a", "product_b", "basket_count", "baskets_a", "baskets_b",
                    total.alias("total_baskets")))


def frequent_product_sets(fact: DataFrame, min_support: int = 100, max_size: int = 3,
                          block_size: int = BLOCK_SIZE) -> DataFrame:
    """Product sets of one to ``max_size`` (at most 3) items in at least ``min_support`` baskets.

    Returns ``items`` (sorted by code point), ``size`` and ``basket_count``.
    """
    if not 1 <= max_size <= 3:
        raise ValueError("max_size must be 1, 2 or 3")
    items = materialize(baskets(fact))
    support = materialize(item_support(items).filter(F.col("support") >= min_support))
    result = support.select(F.array("product_key").alias("items"), F.lit(1).alias("size"),
                            F.col("support").alias("basket_count"))
    if max_size == 1:
        return result
    sets = _frequent_sets(items, support, min_support, max_size, block_size)
    return result.unionByName(sets.select("items", F.size("items").alias("size"), "basket_count"))


def category_cross_sell(fact: DataFrame, products: DataFrame,
                        min_baskets: int = 1) -> DataFrame:
    """Lift of category pairs in same-day baskets.

    A basket's categories are the dimension categories of its products.
    For categories a < b: ``baskets_ab`` = baskets holding both, ``lift`` =
    baskets_ab * total / (baskets_a * baskets_b); above 1 means bought
    together more often than chance.  A basket holds at most one row per
    category, so its pairs are bounded by the size of the category
    taxonomy, not by the basket.
    """
    categories = materialize(
        # One row per buyer, day and product before the join spreads them by product.
        fact.select("user_key", "date_key", "product_key").distinct()
        .join(products.select("product_key", "category"), "product_key", "inner")
        .select("user_key", "date_key", "category").distinct())
    support = categories.groupBy("category").agg(F.count("*").alias("_n"))
    total = categories.select("user_key", "date_key").distinct().agg(F.count("*")).scalar()
    left = categories.select("user_key", "date_key", F.col("category").alias("category_a"))
    right = categories.select("user_key", "date_key", F.col("category").alias("category_b"))
    pairs = (left.join(right, ["user_key", "date_key"], "inner")
             .filter(F.col("category_a") < F.col("category_b"))
             .groupBy("category_a", "category_b").agg(F.count("*").alias("baskets_ab"))
             .filter(F.col("baskets_ab") >= min_baskets))
    return (pairs
            .join(support.select(F.col("category").alias("category_a"),
                                 F.col("_n").alias("baskets_a")), "category_a", "inner")
            .join(support.select(F.col("category").alias("category_b"),
                                 F.col("_n").alias("baskets_b")), "category_b", "inner")
            .select("category_a", "category_b", "baskets_ab", "baskets_a", "baskets_b",
                    total.alias("total_baskets"),
                    (F.col("baskets_ab").cast("double") * total
                     / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift")))
