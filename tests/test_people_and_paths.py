"""People with several accounts, channel credit and purchase sequences against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopsight.operators.channels import channel_revenue_credit, path_steps, removal_effects
from shopsight.operators.people import account_owners, shared_accounts, shifts, similar_names
from shopsight.operators.sequences import purchase_sequences
from shopsight.sources.tables import load_tables, read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def same_person(a, b) -> bool:
    (name_a, born_a), (name_b, born_b) = a, b
    if born_a == born_b:
        return abs(len(name_a) - len(name_b)) <= 2 and edits(name_a, name_b) <= 2
    parts_a, parts_b = ((d.year, d.month, d.day) for d in (born_a, born_b))
    return name_a == name_b and (sum(x != y for x, y in zip(parts_a, parts_b)) == 1
                                 or parts_a == (parts_b[0], parts_b[2], parts_b[1]))


def people_by_comparing_all(customers, partners) -> set:
    rows = []
    for which, table in enumerate((customers, partners)):
        for r in table.collect():
            parts = [(p or "").strip().lower() for p in (r.first_name, r.last_name)]
            if all(parts) and r.birth_date and r.birth_date != dt.date(1900, 1, 1):
                rows.append(((which, r[0]), (" ".join(parts), r.birth_date)))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_key = defaultdict(list)
    for i, (_, (name, born)) in enumerate(rows):
        by_key[name].append(i)
        by_key[born].append(i)
    for group in by_key.values():
        for n, i in enumerate(group):
            for j in group[:n]:
                if same_person(rows[i][1], rows[j][1]):
                    root[find(i)] = find(j)
    found = defaultdict(lambda: ([], []))
    for i, ((which, number), _) in enumerate(rows):
        found[find(i)][which].append(number)
    return {(tuple(sorted(a)), tuple(sorted(b))) for a, b in found.values() if len(a) + len(b) > 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_equal_a_comparison_of_all_accounts(spark, data_dir, folder):
    tables = [read_table(spark, str(data_dir / folder), n) for n in ("customers", "partner_customers")]
    found = shared_accounts(account_owners(*tables)).collect()
    got = {(tuple(r.customer_ids), tuple(r.partner_customer_ids)) for r in found}
    assert len(got) == len(found) > 0
    assert got == people_by_comparing_all(*tables)


def test_people_with_misspelt_names(spark):
    # Names and dates are made up for the test.
    born = dt.date(1980, 3, 4)
    schema = "id long, first_name string, last_name string, birth_date date"
    ours = [(1, " Ana", "Li", born), (2, "BEN", "Stone", born), (3, "Ben", "Stone", dt.date(1980, 4, 3)),
            (4, "Ben", "Stone", dt.date(1981, 5, 3)), (5, None, "Li", born), (6, "Cy", "Roe", dt.date(1900, 1, 1))]
    theirs = [(1, "Anna", "Lia", born), (2, "eBn", "Stone", born), (3, "Cy", "Roe", dt.date(1900, 1, 1)),
              (4, "Anna", "Liane", born), (5, " ", "Li", born)]
    found = shared_accounts(account_owners(
        spark.createDataFrame(ours, schema).withColumnRenamed("id", "customer_id"),
        spark.createDataFrame(theirs, schema).withColumnRenamed("id", "partner_customer_id")))
    assert sorted(map(tuple, found.collect())) == [([1], [1, 4]), ([2, 3], [2])]


def test_few_parts_find_all_similar_names(spark):
    # Names are made up for the test.
    assert sum(len(shifts(part, less)) for part in range(3) for less in range(3)) == 12
    rng = random.Random(5)
    names = sorted({"".join(rng.choices("ab ", k=rng.randint(3, 10))) for _ in range(400)})
    born = dt.date(1980, 3, 4)
    people = spark.createDataFrame([(i, n, born) for i, n in enumerate(names)],
                                   "node long, name string, birth_date date")
    found = {(min(r), max(r)) for r in similar_names(people).collect()}
    assert found == {(a, b) for b in range(len(names)) for a in range(b) if edits(names[a], names[b]) <= 2}


def test_effects_of_a_worked_example():
    # Paths: A-B-bought, A-lost, B-bought, B-lost. Two thirds of what reaches B is bought, so the chance
    # of a purchase is 1/2 * 1/2 * 2/3 + 1/2 * 2/3 = 1/2, without A it is 1/3, and without B 0.
    effects = removal_effects({(None, "A"): 2, (None, "B"): 2, ("A", "B"): 1}, {"B": 2}, {"A": 1, "B": 1})
    assert effects == pytest.approx({"A": 1 / 3, "B": 1.0})
    assert removal_effects({(None, "A"): 3}, {}, {"A": 3}) == {"A": 0.0}
    assert removal_effects({}, {}, {}) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_path_steps_equal_a_walk_through_each_customer(spark, data_dir, folder):
    t = load_tables(spark, str(data_dir / folder))
    channels = {r.campaign_id: r.channel for r in t.marketing_campaigns.collect() if r.channel}
    contacts = defaultdict(list)
    for r in t.customer_acquisition.collect():
        if r.customer_id is not None and r.acquisition_date and r.campaign_id in channels:
            contacts[r.customer_id].append((r.acquisition_date, r.acquisition_id, channels[r.campaign_id]))
    revenue = Counter()
    for r in t.order_items.distinct().filter("quantity * unit_price - discount_amount is not null").collect():
        revenue[r.order_id] += r.quantity * r.unit_price - r.discount_amount
    orders = defaultdict(list)
    total = 0
    for r in t.order_headers.filter("order_status = 'Completed'").collect():
        total += revenue[r.order_id]
        if r.order_date:
            orders[r.customer_id].append((r.order_date, r.order_id))
    steps, credited = Counter(), 0
    for customer, waiting in contacts.items():
        waiting.sort()
        for day, order in [*sorted(orders[customer]), (dt.date.max, None)]:
            path = [c for d, _, c in waiting if d <= day]
            waiting = waiting[len(path):]
            steps.update(("next", a, b) for a, b in zip([None, *path], path))
            if path:
                steps["lost" if order is None else "bought", path[-1], None] += 1
                credited += revenue[order] if order is not None else 0
    rows = path_steps(t).collect()
    assert {tuple(r[:3]): r.times for r in rows if r.kind != "other"} == steps
    assert sum(r.revenue or 0 for r in rows if r.kind == "bought") == credited
    result = channel_revenue_credit(t).collect()
    assert sum(r.revenue for r in result) == pytest.approx(float(total))
    assert [r.revenue for r in result if r.channel is None] == [pytest.approx(float(total - credited))]


def sequences_by_growing(days_of: list[list[set]], min_share: float) -> dict:
    """Frequent sequences, grown item by item and looked up in every customer's days."""
    def has(days, sequence):
        left = iter(days)
        return all(any(item in day for day in left) for item in sequence)

    items = {i for days in days_of for day in days for i in day}
    found, grown = {}, [()]
    while grown:
        longer = [(*s, i) for s in grown for i in items]
        counts = {s: sum(has(days, s) for days in days_of) for s in longer}
        grown = [s for s, n in counts.items() if n / len(days_of) >= min_share]
        found |= {s: counts[s] for s in grown if len(s) > 1}
    return found


@pytest.mark.parametrize("min_share", [0.1, 0.25])
def test_sequences_equal_a_search_through_all_customers(spark, sf0001, min_share):
    t = load_tables(spark, sf0001)
    lines = (t.order_items.join(t.order_headers.filter("order_status = 'Completed'"), "order_id")
             .join(t.products, "product_id").filter("customer_id is not null and order_date is not null")
             .select("customer_id", "order_date", F.expr("category || '/' || subcategory").alias("item"))
             .filter("item is not null"))
    bought = defaultdict(lambda: defaultdict(set))
    for r in lines.collect():
        bought[r.customer_id][r.order_date].add(r.item)
    days_of = [[days[d] for d in sorted(days)] for days in bought.values()]
    rows = purchase_sequences(t, min_share).collect()
    assert {tuple(r["items"]): r.customers for r in rows} == sequences_by_growing(days_of, min_share)
    assert rows and all(r.share == r.customers / len(days_of) for r in rows)


def test_no_purchases_give_no_sequences(spark, sf0001):
    t = load_tables(spark, sf0001)
    assert purchase_sequences(t.replace(order_headers=t.order_headers.limit(0))).collect() == []
