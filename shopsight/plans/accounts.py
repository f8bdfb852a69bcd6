"""Merging customer accounts that share an email, and moving their records to the survivor.

Emails are compared without case and surrounding white space; accounts without one are never
merged. All four results are committed tables below one folder: ``customers``, ``order_headers``,
``customer_acquisition`` and ``survivors`` (``customer_id, survivor_id`` for every old account).
Merging the merged tables again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.operators.customers import normalized_email
from shopsight.sinks.versioned import commit, read_version
from shopsight.sources.schemas import CUSTOMERS
from shopsight.sources.tables import ShopTables


def keyed_accounts(customers: DataFrame) -> DataFrame:
    """Customers with their normalized email (NULL if blank) and ``_group``, which is equal for
    accounts that belong together. Accounts without an email have groups of their own."""
    email = normalized_email()
    return (customers.withColumn("email", F.when(email != "", email))
            .withColumn("_group", F.struct("email", F.when(F.col("email").isNull(),
                                                           F.col("customer_id")).alias("id"))))


def merged_customers(customers: DataFrame) -> DataFrame:
    """One row per surviving account: the smallest id of each group, and per column the value of
    the smallest id that has one."""
    def first_known(name: str):
        known = F.when(F.col(name).isNotNull(), F.col("customer_id"))
        return F.min_by(name, known).alias(name)

    fields = [f.name for f in CUSTOMERS.fields]
    return (keyed_accounts(customers).groupBy("_group")
            .agg(F.min("customer_id").alias("customer_id"),
                 *(first_known(name) for name in fields if name != "customer_id"))
            .select(*fields))


def account_survivors(customers: DataFrame) -> DataFrame:
    """``customer_id, survivor_id`` for every account."""
    accounts = keyed_accounts(customers).select("customer_id", "_group")
    survivors = accounts.groupBy("_group").agg(F.min("customer_id").alias("survivor_id"))
    return accounts.join(survivors, "_group").select("customer_id", "survivor_id")


def under_survivor(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """``rows`` with each ``customer_id`` replaced by its survivor; unknown ids stay."""
    return (rows.join(survivors, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
            .select(*rows.columns))


def merge_duplicate_customers(t: ShopTables, root: str) -> DataFrame:
    """Store the merged tables below ``root``; return the surviving accounts with the number of
    accounts, orders and acquisition records they now hold."""
    spark = t.customers.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        version = commit(df, f"{root}/{name}")
        return read_version(spark, f"{root}/{name}", version=version)

    def per_customer(rows: DataFrame, name: str, key: str = "customer_id") -> DataFrame:
        return rows.groupBy(F.col(key).alias("customer_id")).agg(F.count("*").alias(name))

    survivors = stored(account_survivors(t.customers), "survivors")
    customers = stored(merged_customers(t.customers), "customers")
    orders = stored(under_survivor(t.order_headers, survivors), "order_headers")
    records = stored(under_survivor(t.customer_acquisition, survivors), "customer_acquisition")
    counts = ("orders", "acquisitions")
    return (customers.join(per_customer(survivors, "merged_accounts", "survivor_id"), "customer_id")
            .join(per_customer(orders, "orders"), "customer_id", "left")
            .join(per_customer(records, "acquisitions"), "customer_id", "left")
            .fillna(0, list(counts))
            .select(*customers.columns, "merged_accounts", *counts))
