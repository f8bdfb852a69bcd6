"""The clean sales table that reports and dashboards read.

Accepted order lines with the order's current status, the surviving customer account and the
product's category, revenue and profit. Both the sales table and the rejected lines are committed
tables, so a stopped build leaves the previous ones whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.money import line_profit, money, net_revenue
from shopsight.operators.feed import apply_status_feed
from shopsight.operators.quality import classify_order_lines
from shopsight.plans.accounts import account_survivors, merged_customers, under_survivor
from shopsight.sinks.versioned import commit, read_version
from shopsight.sources.tables import ShopTables


def sales_lines(t: ShopTables, accepted: DataFrame) -> DataFrame:
    """The rows of the sales table for ``accepted`` order lines."""
    orders = under_survivor(apply_status_feed(t.order_headers, t.order_status_log,
                                              keep=("customer_id", "order_date")),
                            account_survivors(t.customers))
    orders = orders.join(merged_customers(t.customers).select("customer_id", "state"),
                         "customer_id", "left")
    products = t.products.select("product_id", "category", "cost_price")
    return (accepted.join(orders, "order_id").join(products, "product_id")
            .select("order_item_id", "order_id", "customer_id", "product_id", "order_date",
                    "order_status", "state", "category", "quantity",
                    money(net_revenue()).alias("net_revenue"), money(line_profit()).alias("profit")))


def build_sales_mart(t: ShopTables, root: str) -> DataFrame:
    """Store ``<root>/sales`` and ``<root>/rejected_lines`` (with their reason); return the sales."""
    spark = t.order_items.sparkSession
    checked = classify_order_lines(t)
    commit(checked.filter("reason is not null"), f"{root}/rejected_lines")
    version = commit(sales_lines(t, checked.filter("reason is null")), f"{root}/sales")
    return read_version(spark, f"{root}/sales", version=version)
