"""Load-time data quality: row counts, schema rule violations, orphan keys, quarantine and
de-duplication of order lines.

Every check runs as one aggregate pass per table over the whole table; violation counts are
unpivoted into rows with an ``explode`` of a literal-length array, not by re-reading the table
once per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.operators.facts import distinct_lines
from shopsight.sources.schemas import FOREIGN_KEYS, KEYS, MAX_LENGTHS, NOT_NULL, TABLE_NAMES
from shopsight.sources.tables import ShopTables

CHECKED_TABLES = ("customers", "products", "order_headers", "order_items",
                  "marketing_campaigns", "customer_acquisition")


def table_counts(t: ShopTables, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """``table_name, record_count`` for every table, repeated rows included."""
    frames = [t.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
              .select(F.lit(name).alias("table_name"), "record_count") for name in names]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def table_checks(name: str) -> list[tuple[str, Column]]:
    """The (check_name, violation count) aggregates of one table."""
    key = KEYS[name]
    checks: list[tuple[str, Column]] = []
    unique_cols = [key] + (["email"] if name == "customers" else [])
    for c in unique_cols:
        checks.append((f"{c}:duplicate", F.count(c) - F.count_distinct(c)))
    for c in [key, *NOT_NULL.get(name, ())]:
        checks.append((f"{c}:null", F.count_if(F.col(c).isNull())))
    for c, limit in MAX_LENGTHS.get(name, {}).items():
        checks.append((f"{c}:too_long", F.count_if(F.length(c) > limit)))
    return checks


def validate_constraints(t: ShopTables, names: tuple[str, ...] = CHECKED_TABLES) -> DataFrame:
    """Violation counts of key, uniqueness, not-null and length rules, per table and check."""
    frames = []
    for name in names:
        checks = table_checks(name)
        row = t.table(name).agg(*[c.cast("bigint").alias(f"_c{i}")
                                  for i, (_, c) in enumerate(checks)])
        pairs = F.array(*[F.struct(F.lit(label).alias("check_name"),
                                   F.col(f"_c{i}").alias("violations"))
                          for i, (label, _) in enumerate(checks)])
        frames.append(row.select(F.lit(name).alias("table_name"),
                                 F.explode(pairs).alias("_v"))
                      .select("table_name", "_v.check_name", "_v.violations"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def check_foreign_keys(t: ShopTables) -> DataFrame:
    """Orphan counts for the five foreign keys; NULL keys pass. Lines count once per id."""
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        rows = t.table(child)
        if child == "order_items":
            rows = distinct_lines(rows.select("order_item_id", col))
        keys = t.table(parent).select(F.col(pcol).alias(col))
        orphans = (rows.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("orphans")))
        frames.append(orphans.select(F.lit(f"{child}.{col}").alias("relation"), "orphans"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


QUARANTINE_REASONS = ("unknown_order", "unknown_product", "bad_quantity", "missing_price")


def classify_order_lines(t: ShopTables) -> DataFrame:
    """Distinct raw lines with ``reason``: the first failing rule, NULL when the line is clean."""
    lines = distinct_lines(t.order_items)
    orders = t.order_headers.select("order_id", F.lit(True).alias("_has_order"))
    products = t.products.select("product_id", F.lit(True).alias("_has_product"))
    tagged = lines.join(orders, "order_id", "left").join(products, "product_id", "left")
    reason = (F.when(F.col("_has_order").isNull(), QUARANTINE_REASONS[0])
              .when(F.col("_has_product").isNull(), QUARANTINE_REASONS[1])
              .when(F.col("quantity").isNull() | (F.col("quantity") < 1), QUARANTINE_REASONS[2])
              .when(F.col("unit_price").isNull(), QUARANTINE_REASONS[3]))
    return tagged.withColumn("reason", reason).drop("_has_order", "_has_product")


def quarantine_order_lines(t: ShopTables) -> DataFrame:
    """``order_item_id, accepted, reason`` for every distinct raw line."""
    return classify_order_lines(t).select("order_item_id",
                                          F.col("reason").isNull().alias("accepted"), "reason")


def deduplicate_order_lines(t: ShopTables) -> DataFrame:
    """The raw lines with re-delivered copies removed; all other rows stay as they are."""
    return distinct_lines(t.order_items).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount",
        "created_at")
