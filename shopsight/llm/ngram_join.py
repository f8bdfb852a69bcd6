"""Near duplicates by an n-gram Jaccard join: prefix filtering, then comparison of whole sets.

Documents are rows and n-grams are columns of a sparse matrix. Only a few pairs of rows can reach
the wanted similarity, and sizes tell which:

* two sets of sizes ``m <= n`` can reach the threshold only if ``m / n`` does, and their overlap
  must reach ``share * (m + n)``. So they agree on at least one of the first few n-grams of each
  in any common order. Only these columns are joined, with the most common n-grams last in the
  order, so that a passage which many documents quote brings none of them together;
* columns that only one document holds are dropped before any row of them is joined, and they
  bound the overlaps of that document from above: one with many n-grams of its own is compared
  with nothing;
* within a column, each document is first compared with a few only: the likeliest origin of the
  others and some random ones. Of these, each takes the one that most others met as well, since
  long documents meet in many columns and would be compared with all of their group. Components of
  these links join most near copies; after that only pairs from different components are left to
  compare. Of these, only pairs whose parity sketches differ in few enough bits leave the join, and
  longer sketches of the sets drop most of the others.

The full overlap is then counted for the pairs that remain, which makes the groups exact. Not every
link within a group is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm import code_exchange as ce
from shopsight.functions.components import connected_components
from shopsight.llm.text_codes import run_codes, scramble, text_parts, word_codes
from shopsight.session import work_dir

#: How many of the most common n-grams are put last. Only speed depends on it.
MOST_COMMON = 200_000
#: 64-bit parts of a parity sketch.
SKETCH = 8
#: Members of a crowded column that all others are compared with first.
RANDOM_MEMBERS = 3
#: Up to so many pairs, the names of their texts go to every task and the other texts stay in place.
FEW_PAIRS = 200_000


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted codes of each text's distinct runs of ``width`` words."""
    for _, data, offsets in text_parts(column):
        codes, bounds = run_codes(*word_codes(data, offsets), width)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield np.unique(codes[start:end])


def parity_sketch(codes: np.ndarray, parts: int = 64 * SKETCH) -> bytes:
    """For each of ``parts`` parts of the code range, whether the set has an odd number there.

    An n-gram that only one of two sets holds changes one bit, so their sketches never differ in
    more bits than the sets do in n-grams.
    """
    part = ((codes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.packbits(np.bincount(part.astype(np.int64), minlength=parts) % 2 == 1).tobytes()


def full_sketch(codes: np.ndarray) -> bytes:
    """A parity sketch with a bit or more for each n-gram, in a power of two of parts.

    Short sketches of long sets look alike whatever the sets hold; these tell them apart.
    """
    return parity_sketch(codes, max(64 * SKETCH, 1 << (len(codes) - 1).bit_length()))


def differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two full sketches differ, with the parts of the longer one joined to fit."""
    a, b = (np.unpackbits(np.frombuffer(x, np.uint8)) for x in (a, b))
    parts = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(parts, -1), axis=1) for x in (a, b))
    return int(np.count_nonzero(a != b))


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """The most common n-grams, at most ``MOST_COMMON``.

    Every batch of documents reports those that three of its documents hold.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0), width) if len(s)]
            codes, counts = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64),
                                      return_counts=True)
            often = counts >= 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[often].view(np.int64)), pa.array(counts[often])], ["code", "n"])

    counted = docs.select("text").mapInArrow(count, "code long, n long")
    top = counted.groupBy("code").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "code").limit(
        MOST_COMMON)
    # 8 bytes each, in the order that look-ups rely on: that of unsigned codes.
    return np.sort(top.toArrow()["code"].to_numpy().view(np.uint64))


def shared_columns(sets: DataFrame) -> DataFrame:
    """``code`` and ``row`` for every code in ``firsts`` that another set's ``firsts`` hold too.

    Rows with equal ``set_code`` are one set.
    ``row`` describes the set: ``reach`` is its size ``n`` less those of its ``firsts`` that no
    other set's ``firsts`` hold, ``late, last`` the place in the common order up to which its
    ``firsts`` go, and ``sketch0`` and so on its parity sketch.
    """
    spark = sets.sparkSession
    total = sets.agg(F.sum(F.octet_length("firsts"))).first()[0] or 0
    n_blocks, n = ce.block_counts(total, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Equal sets meet in their block, so one shuffle serves both.
    blocks = (sets.withColumn("block", F.pmod(F.xxhash64("set_code"), F.lit(n_blocks)))
              .repartition("block").groupBy("block", "set_code")
              .agg(*(F.first(c).alias(c) for c in ("n", "late", "sketch", "firsts"))))

    sketch = [f"sketch{k}" for k in range(SKETCH)]

    def codes_of(table: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(v.as_py(), np.uint64) for v in table["firsts"]]

    def send(key: tuple, table: pa.Table) -> pa.Table:
        # ``firsts`` are small codes; scrambled, they fill all buckets alike.
        return ce.entries(key[0].as_py(), 1, n,
                          np.unique(scramble(np.concatenate(codes_of(table)))))

    def choose(key: tuple, table: pa.Table, reports: pa.Table) -> pa.Table:
        parts = codes_of(table)
        codes = scramble(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
        known, _ = ce.reports_of(reports, 1)
        distinct, place, count = np.unique(codes, return_inverse=True, return_counts=True)
        shared = (count > 1) | ce.look_up(distinct, known, np.ones(len(known), bool),
                                          np.zeros(1, bool))
        here = np.flatnonzero(shared[place])
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        row = owner[here]
        sizes = table["n"].to_numpy()
        own = np.bincount(owner, minlength=len(parts)) - np.bincount(row, minlength=len(parts))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.int64).reshape(-1, SKETCH)
        last = np.array([p[-1] for p in parts], np.uint64) ^ np.uint64(1 << 63)  # order of signed
        return pa.table({"code": codes[here].view(np.int64),
                         "set_code": table["set_code"].to_numpy()[row], "n": sizes[row],
                         "reach": (sizes - own)[row], "late": table["late"].to_numpy()[row],
                         "last": last.view(np.int64)[row],
                         **{name: sketches[row, k] for k, name in enumerate(sketch)}})

    reports = ce.exchange(blocks.groupBy("block").applyInArrow(send, ce.ENTRIES), ce.held_by_two)
    return (blocks.groupBy("block").cogroup(reports.groupBy("block"))
            .applyInArrow(choose, "code long, set_code long, n long, reach long, late boolean, "
                                  "last long, " + ", ".join(f"{name} long" for name in sketch))
            .select("code", F.struct("set_code", "n", "reach", "late", "last", *sketch).alias("row")))


def can_link(a: Column, b: Column, percent: int) -> Column:
    """Whether the sizes of two sets leave room for enough overlap.

    Of the two, the one whose ``firsts`` end earlier in the common order shares none of those
    that only it holds, so its ``reach`` bounds the overlap. The sketches bound how many n-grams
    are in only one of the sets.
    """
    differ = sum((F.bit_count(a[f"sketch{k}"].bitwiseXOR(b[f"sketch{k}"])) for k in range(SKETCH)),
                 F.lit(0))
    ends_first = F.struct(a["late"], a["last"]) <= F.struct(b["late"], b["last"])
    most = F.when(ends_first, a["reach"]).otherwise(b["reach"])
    return ((100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"]))
            & ((100 + percent) * most >= percent * (a["n"] + b["n"]))
            & ((100 + percent) * differ <= (100 - percent) * (a["n"] + b["n"])))


def set_name(codes: np.ndarray) -> int:
    """A 64-bit name for a whole set."""
    return int(scramble(codes + np.uint64(len(codes))).sum(dtype=np.uint64).view(np.int64))


def whole_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``set_code, codes`` of the texts whose hashes ``wanted`` lists (``text_code``)."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(0), width))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_name(c) for c in found], pa.int64()),
                 pa.array([c.view(np.int64) for c in found], pa.list_(pa.int64()))],
                ["set_code", "codes"])

    texts = (docs.select("text", F.xxhash64("text").alias("text_code"))
             .join(wanted, "text_code", "left_semi").select("text"))
    return (texts.mapInArrow(sets, "set_code long, codes array<long>")
            .groupBy("set_code").agg(F.first("codes").alias("codes")))


def likeliest_pairs(pairs: DataFrame) -> DataFrame:
    """For every set in ``pairs`` (``a, b``), its pair with the set that is in most pairs."""
    both = pairs.union(pairs.select("b", "a"))
    met = both.groupBy("b").count()
    chosen = (both.join(met, "b").groupBy("a")
              .agg(F.max(F.struct("count", "b")).getField("b").alias("b")))
    return chosen.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs (``a, b``) that are not in one component yet."""
    left = roots.select(F.col("node").alias("a"), F.col("root").alias("_a"))
    right = roots.select(F.col("node").alias("b"), F.col("root").alias("_b"))
    return (pairs.join(left, "a", "left").join(right, "b", "left")
            .filter(F.coalesce("_a", "a") != F.coalesce("_b", "b")).select("a", "b"))


def plausible(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets (``a, b``) whose full sketches leave room for enough overlap.

    Comparing two sets moves both of them whole, over 30 times as much as their sketches.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([differing_bits(x.as_py(), y.as_py())
                               for x, y in zip(batch["_a"], batch["_b"])], np.int64)
            near = (100 + percent) * differ <= (100 - percent) * batch["n"].to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(near))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_code")).distinct()
    sets = (rows.join(wanted, "set_code", "left_semi").groupBy("set_code")
            .agg(F.first("n_shingles").alias("n"), F.first("full_sketch").alias("sketch")))
    left = sets.select(F.col("set_code").alias("a"), F.col("n").alias("n_a"),
                       F.col("sketch").alias("_a"))
    right = sets.select(F.col("set_code").alias("b"), F.col("n").alias("n_b"),
                        F.col("sketch").alias("_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "_a", "_b")
            .mapInArrow(judge, "a long, b long"))


def compare_sets(pairs: DataFrame, docs: DataFrame, rows: DataFrame, width: int, percent: int
                 ) -> DataFrame:
    """The pairs of sets (``a, b``) that are similar enough, by their full overlap."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_code")).distinct()
    texts = (rows.join(wanted, "set_code", "left_semi").groupBy("set_code")
             .agg(F.min("text_code").alias("text_code")).select("text_code"))
    if pairs.count() <= FEW_PAIRS:
        texts = F.broadcast(texts)
    sets = whole_sets(docs, texts, width)
    left = sets.select(F.col("set_code").alias("a"), F.col("codes").alias("_a"))
    right = sets.select(F.col("set_code").alias("b"), F.col("codes").alias("_b"))
    overlap = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * overlap >= percent * (F.size("_a") + F.size("_b") - overlap))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group near duplicates: ``doc_id, n_shingles, component_id`` for every row.

    Words are runs of characters other than ASCII white space, lower-cased over A-Z. A document's
    set holds its distinct runs of ``width`` words, or all of its words as one if it has fewer.
    Two documents link when their sets' Jaccard similarity is at least ``percent`` / 100, and
    ``component_id`` is the smallest ``doc_id`` that links lead to.

    A text without words is empty and links with nothing, not even with other empty texts.
    Repeated rows and exact copies are in one component; rows without an id can be in a component
    but never name it, so theirs can be null. Other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram-join")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    common = spark.sparkContext.broadcast(common_shingles(docs, width))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = common.value
        for batch in batches:
            sizes, names, firsts, lates, sketches, full = [], [], [], [], [], []
            for codes in shingle_sets(batch.column(2), width):
                n = len(codes)
                late = ce.look_up(codes, last, np.ones(len(last), bool), np.zeros(n, bool))
                needed = -(-percent * n // 100)
                order = np.argsort(late, kind="stable")[:n - needed + 1 if n else 0]
                sizes.append(n)
                names.append(set_name(codes))
                firsts.append(codes[order].tobytes())
                sketches.append(parity_sketch(codes))
                full.append(full_sketch(codes))
                lates.append(bool(late[order[-1:]].any()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(lates, pa.bool_()), pa.array(sketches, pa.binary()),
                 pa.array(firsts, pa.binary()), pa.array(full, pa.binary())],
                ["doc_id", "text_code", "n_shingles", "set_code", "late", "sketch", "firsts",
                 "full_sketch"])

    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              F.xxhash64("text").alias("text_code"), "text")
                  .mapInArrow(sets, "doc_id long, text_code long, n_shingles long, set_code long, "
                                    "late boolean, sketch binary, firsts binary, full_sketch binary"),
                  "sets")
    # Equal sets are one row of the matrix from here on.
    filled = rows.filter("n_shingles > 0")
    columns = stored(shared_columns(filled.select(
        "set_code", F.col("n_shingles").alias("n"), "late", "sketch", "firsts")), "columns")
    # Nothing in them is null. Where only some steps know that, they don't share their shuffles.
    filled_in = " and ".join(f"{c} is not null" for c in (
        "code", "row.set_code", "row.n", *(f"row.sketch{k}" for k in range(SKETCH))))
    columns = columns.filter(filled_in)

    fits = can_link(F.col("row"), F.col("other"), percent)
    # Rows of columns are wide, so all that follows shares one shuffle of them.
    by_code = columns.repartition("code")
    # The likeliest origin of the others has the fewest rare n-grams, so its ``firsts`` end last.
    origin = F.max(F.struct("row.late", F.col("row.reach") - F.col("row.n"), "row.last", "row")
                   ).getField("row")
    origins = by_code.groupBy("code").agg(origin.alias("other"))
    # Several groups can meet in a crowded column; random members reach each of them.
    crowded = by_code.join(columns.groupBy("code").count().filter("count > 8").select("code"), "code")
    members = crowded.groupBy("code").agg(*(
        F.max(F.struct(F.xxhash64("code", "row.set_code", F.lit(k)), "row")).getField("row")
        .alias(f"m{k}") for k in range(RANDOM_MEMBERS)))
    members = members.select("code", F.explode(F.array(*members.columns[1:])).alias("other"))
    stars = stored(by_code.join(origins, "code").unionByName(crowded.join(members, "code"))
                   .filter("row.set_code <> other.set_code").filter(fits)
                   .select(F.least("row.set_code", "other.set_code").alias("a"),
                           F.greatest("row.set_code", "other.set_code").alias("b"))
                   .distinct(), "stars")
    likeliest = stored(likeliest_pairs(stars), "likeliest")
    links = stored(compare_sets(likeliest, docs, filled, width, percent), "links")
    roots = connected_components(links)
    others = stored(apart(stars.join(likeliest, ["a", "b"], "left_anti"), roots), "others")
    others = stored(plausible(others, filled, percent), "plausible_others")
    if not others.isEmpty():
        more = stored(compare_sets(others, docs, filled, width, percent), "other_links")
        if not more.isEmpty():
            links = links.union(more)
            roots = connected_components(links)

    # Columns that still join different components: only their rows are moved whole.
    placed = (columns.select("code", F.col("row.set_code").alias("set_code"))
              .join(roots, F.col("set_code") == F.col("node"), "left")
              .select("code", F.coalesce("root", "set_code").alias("root")))
    several = (placed.groupBy("code").agg(F.min("root").alias("_x"), F.max("root").alias("_y"))
               .filter("_x < _y").select("code"))
    left = stored(columns.join(several, "code", "left_semi")
                  .join(roots, F.col("row.set_code") == F.col("node"), "left")
                  .select("code", "row", F.coalesce("root", "row.set_code").alias("root")), "left")
    left = left.filter(f"{filled_in} and root is not null")
    right = left.select("code", F.col("row").alias("other"), F.col("root").alias("other_root"))
    rest = stored(left.join(right, (left["code"] == right["code"])
                            & (F.col("row.set_code") < F.col("other.set_code"))
                            & (F.col("root") != F.col("other_root")) & fits)
                  .select(F.col("row.set_code").alias("a"), F.col("other.set_code").alias("b"))
                  .distinct()
                  .join(stars, ["a", "b"], "left_anti"), "rest")
    rest = stored(plausible(rest, filled, percent), "plausible_rest")
    if not rest.isEmpty():
        more = stored(compare_sets(rest, docs, filled, width, percent), "more_links")
        if not more.isEmpty():
            roots = connected_components(links.union(more))

    named = (filled.groupBy("set_code").agg(F.min("doc_id").alias("first_id"))
             .join(roots, F.col("set_code") == F.col("node"), "left")
             .withColumn("root", F.coalesce("root", "set_code")))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(names, "root").select(F.col("set_code").alias("_set"), "component_id")
    return (rows.join(groups, (F.col("set_code") == F.col("_set")) & (F.col("n_shingles") > 0),
                      "left")
            .select("doc_id", "n_shingles", F.when(F.col("_set").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the smallest ``doc_id`` stays.

    Settings are those of ``near_duplicates``. Of repeated rows one stays. Texts without words and
    rows without an id are never near duplicates of others and stay.
    """
    groups = near_duplicates(docs.filter("doc_id is not null"), **settings)
    extra = groups.filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.dropDuplicates(["doc_id", "text"]).join(extra, "doc_id", "left_anti").select(
        *docs.columns)
