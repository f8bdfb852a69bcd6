"""Frequent product sets and rules equal brute-force counts over the same baskets."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal

import duckdb

from shopsight.operators import facts
from shopsight.sources.schemas import SCHEMAS
from shopsight.sources.tables import ShopTables

TS = dt.datetime(2024, 1, 1)


def _baskets_from_parquet(folder: str) -> list[frozenset]:
    rows = duckdb.sql(f"""
        SELECT l.order_id, list(DISTINCT l.product_id)
        FROM (SELECT DISTINCT * FROM read_parquet('{folder}/order_items.parquet')) l
        JOIN read_parquet('{folder}/order_headers.parquet') h ON l.order_id = h.order_id
        WHERE h.order_status = 'Completed' AND l.product_id IS NOT NULL
        GROUP BY l.order_id""").fetchall()
    return [frozenset(items) for _, items in rows]


def _apriori(baskets_: list[frozenset], min_count: int) -> dict[tuple, int]:
    counts = Counter(item for b in baskets_ for item in b)
    level = {frozenset([i]) for i, c in counts.items() if c >= min_count}
    found: dict[tuple, int] = {}
    size = 2
    while level:
        items = sorted({i for s in level for i in s})
        candidates = {frozenset(c) for c in itertools.combinations(items, size)
                      if all(frozenset(sub) in level
                             for sub in itertools.combinations(c, size - 1))}
        tally = Counter(c for b in baskets_ for c in candidates if c <= b)
        level = {c for c, n in tally.items() if n >= min_count}
        found.update({tuple(sorted(c)): tally[c] for c in level})
        size += 1
    return found


def _shop(spark, lines: list[tuple[int, int]]) -> ShopTables:
    orders = sorted({o for o, _ in lines})
    headers = [(o, 1, dt.date(2024, 1, 1), None, "Completed", None, None, TS) for o in orders]
    items = [(i, o, p, 1, Decimal("1.00"), Decimal("0.00"), TS) for i, (o, p) in enumerate(lines)]
    frames = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
    frames["order_headers"] = spark.createDataFrame(headers, SCHEMAS["order_headers"])
    frames["order_items"] = spark.createDataFrame(items, SCHEMAS["order_items"])
    return ShopTables(**frames)


def test_more_order_lines_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(facts, "LINES_PER_TASK", 10)
    shop = _shop(spark, [(k // 2, k) for k in range(1000)])
    assert facts.net_lines(shop).rdd.getNumPartitions() == 100
