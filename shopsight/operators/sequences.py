"""The typical order in which customers buy from the shop's subcategories."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.operators.facts import net_lines
from shopsight.session import shared_dir
from shopsight.sources.tables import ShopTables

ANY_LENGTH = 2**31 - 1


def purchase_days(t: ShopTables) -> DataFrame:
    """``customer_id, sequence``: what each customer bought on each day with purchases, in order.

    Items are ``category/subcategory``. A customer's row holds each item once a day at most.
    """
    item = F.concat("category", F.lit("/"), "subcategory")
    products = t.products.select("product_id", item.alias("item")).filter("item is not null")
    days = (net_lines(t).filter("customer_id is not null and order_date is not null")
            .select("customer_id", "order_date", "product_id").distinct().join(products, "product_id")
            .groupBy("customer_id", "order_date").agg(F.sort_array(F.collect_set("item")).alias("items")))
    in_order = F.sort_array(F.collect_list(F.struct("order_date", "items")))
    return days.groupBy("customer_id").agg(in_order["items"].alias("sequence"))


def purchase_sequences(t: ShopTables, min_share: float = 0.02) -> DataFrame:
    """Sequences of two or more items that at least ``min_share`` of all buyers have bought on one
    day after another: ``items, customers, share``. Other purchases may lie between.
    """
    shared_dir(t.customers.sparkSession)
    bought = purchase_days(t).select("sequence").checkpoint()
    buyers = bought.count()
    # A hair below the limit, so that rounding loses no sequence; the exact limit follows.
    found = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=ANY_LENGTH,
                       maxLocalProjDBSize=32_000_000).findFrequentSequentialPatterns(bought)
    share = F.col("freq") / F.lit(max(buyers, 1))
    return (found.filter((F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1))
            .select(F.flatten("sequence").alias("items"), F.col("freq").alias("customers"),
                    share.alias("share"))
            .filter(F.col("share") >= min_share))
