"""People who hold several accounts under misspelt names or wrong birth dates.

Accounts match if their birth dates are equal and their names at most two edits apart, or if their
names are equal and the dates differ in the day, the month or the year only, or by swapped day and
month. Whoever matches directly or through others is one person. Names are compared without case and
outer white space; accounts without a full name or a real birth date match nothing.

No account is compared with all others. A name that is cut into three parts keeps one of them whole
through two edits, moved by two characters at most, so only names with the same birth date and such a
part in common are compared. Accounts with equal names meet by what is equal in their dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.components import connected_components
from shopsight.session import shared_dir

EDITS = 2
PARTS = EDITS + 1
UNKNOWN_BIRTH = "1900-01-01"


def accounts(customers: DataFrame, partners: DataFrame) -> DataFrame:
    """``account, is_partner, id, name, birth_date`` of both tables; ``name`` is NULL if the account
    can't be matched. ``account`` numbers the rows of both tables."""
    def plain(name: str) -> Column:
        part = F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
        return F.when(part != "", part)

    def rows(table: DataFrame, key: str, is_partner: bool) -> DataFrame:
        born = F.col("birth_date") != F.lit(UNKNOWN_BIRTH).cast("date")
        return table.select((F.col(key) * 2 + int(is_partner)).alias("account"),
                            F.lit(is_partner).alias("is_partner"), F.col(key).alias("id"),
                            F.when(born, F.concat(plain("first_name"), F.lit(" "), plain("last_name")))
                            .alias("name"), "birth_date")

    return rows(customers, "customer_id", False).union(rows(partners, "partner_customer_id", True))


def similar_dates(people: DataFrame) -> DataFrame:
    """Links between equal names whose birth dates differ as typing errors do.

    Such names meet in groups that hold a date once each: all days of a month, all months or years
    with a day, or a date and its swapped form. So the calendar bounds every group.
    """
    year, month, day = F.year("birth_date"), F.month("birth_date"), F.day("birth_date")

    def key(kind: int, year: Column, month: Column, day: Column) -> Column:
        """One number, as each account sends four of them."""
        return ((year * 100 + month) * 100 + day) * 4 + kind

    none = F.lit(0)
    keys = F.array(key(0, year, month, none), key(1, year, none, day), key(2, none, month, day),
                   key(3, year, F.least(month, day), F.greatest(month, day)))
    return (people.select("node", "name", F.explode(keys).alias("key")).groupBy("name", "key")
            .agg(F.min("node").alias("b"), F.collect_list("node").alias("nodes"))
            .filter(F.size("nodes") > 1).select(F.explode("nodes").alias("a"), "b"))


def shifts(number: int, less: int) -> range:
    """By how many characters part ``number`` of a name can be moved in one that is ``less`` longer.

    Each part before it that is not whole takes an edit, and so does each one behind it. If the part
    is moved further than either side's edits explain, another part is whole and is found instead.
    """
    before, behind = number, EDITS - number
    return range(max(-before, less - behind), min(before, less + behind) + 1)


def similar_names(people: DataFrame) -> DataFrame:
    """Links between names with equal birth dates that are at most ``EDITS`` edits apart."""
    size = F.length("name")

    def part(number: int, length: Column, shift: int = 0) -> Column:
        """The key of a part that a name of ``length`` characters has, read ``shift`` further on."""
        start = F.floor(length * number / PARTS).cast("int")
        end = F.floor(length * (number + 1) / PARTS).cast("int")
        inside = (start + shift >= 0) & (end + shift <= size)
        text = F.substring("name", start + shift + 1, end - start)
        # Parts with equal hashes only cost a comparison.
        return F.when(inside, F.xxhash64(F.lit(number), length, text))

    kept = people.select("birth_date", F.col("node").alias("b"), F.col("name").alias("name_b"),
                         F.explode(F.array(*(part(i, size) for i in range(PARTS)))).alias("part"))
    # The longer name looks for parts of names up to two characters shorter.
    sought = [part(i, size - less, shift) for less in range(EDITS + 1) for i in range(PARTS)
              for shift in shifts(i, less)]
    seeking = people.select("birth_date", F.col("node").alias("a"), "name",
                            F.explode(F.array_distinct(F.array_compact(F.array(*sought)))).alias("part"))
    return (seeking.join(kept, ["birth_date", "part"])
            .filter((F.col("a") != F.col("b")) & (F.levenshtein("name", "name_b", EDITS) >= 0))
            .select("a", "b"))


def account_owners(customers: DataFrame, partners: DataFrame) -> DataFrame:
    """``is_partner, id, person``: which person each account of both tables belongs to.

    ``person`` is the smallest account number of the person.
    """
    shared_dir(customers.sparkSession)
    everyone = accounts(customers, partners)
    named = everyone.filter("name is not null and birth_date is not null")
    people = named.groupBy("name", "birth_date").agg(F.min("account").alias("node")).checkpoint()
    same = (named.join(people, ["name", "birth_date"])
            .select(F.col("account").alias("a"), F.col("node").alias("b")))
    persons = connected_components(same.union(similar_dates(people)).union(similar_names(people)))
    return (everyone.join(persons, everyone["account"] == persons["node"], "left")
            .select("is_partner", "id", F.coalesce("root", "account").alias("person")))


def shared_accounts(owners: DataFrame) -> DataFrame:
    """``customer_ids, partner_customer_ids`` of every person with two or more accounts."""
    def ids(which: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(which, F.col("id"))))

    return (owners.groupBy("person")
            .agg(ids(~F.col("is_partner")).alias("customer_ids"),
                 ids(F.col("is_partner")).alias("partner_customer_ids"), F.count("*").alias("n"))
            .filter("n > 1").select("customer_ids", "partner_customer_ids"))
