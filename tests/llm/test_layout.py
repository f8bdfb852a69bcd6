"""Source mixing, resharding and the pipeline's stages."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from shopsight.llm.mixing import mix_sources, mixed_documents
from shopsight.llm.sharding import cheapest_flow, reshard, rewrite_affected, source_shard
from tests.llm.rows import frame, odd_corpus, ordered, prose


def targets(sizes: dict, weights=(5, 2, 1)) -> dict:
    """Share 150 % of all words by weight, at most twice each source, by repeated filling."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= 2 * sizes[s]}
        for s in full or open_:
            out[s] = 2.0 * sizes[s] if full else weight[s] * unit
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def test_every_source_comes_near_its_target(spark):
    rng = random.Random(8)
    rows = odd_corpus() + [(2000 + i, prose(rng, 30), rng.choice(["a", "a", "a", "b", "d", None]))
                           for i in range(600)]
    found = mix_sources(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    expected, taken = targets(sizes), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    largest = max(r.size for r in found)
    assert all(abs(taken[s] - expected[s]) <= largest for s in sizes)
    again = mix_sources(frame(spark, rows).repartition(5)).collect()
    assert ordered(again) == ordered(found)


def test_a_source_without_words_gives_nothing(spark):
    rows = [(1, "one two three", "a"), (2, "", "b"), (3, None, "b")]
    found = mix_sources(frame(spark, rows)).collect()
    assert {r.doc_id: (r.taken, r.finish is None) for r in found} == {1: (6, False), 2: (0, True),
                                                                     3: (0, True)}


def test_mixed_documents_are_whole_rows(spark):
    docs = frame(spark, odd_corpus())
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    words = sum(r.taken for r in mix_sources(docs).collect())
    assert sum(len(r.text.split()) for r in mix.collect()) == words
    assert mixed_documents(frame(spark, [])).count() == 0


def test_the_cheapest_flow_moves_only_the_surplus():
    rng = random.Random(9)
    for _ in range(30):
        n = rng.randrange(1, 7)
        supply = [rng.randrange(50) for _ in range(n)]
        demand = [sum(supply) // n] * (n - 1)
        demand.append(sum(supply) - sum(demand))
        flow = cheapest_flow(supply, demand)
        assert [sum(x for i, _, x in flow if i == k) for k in range(n)] == supply
        assert [sum(x for _, j, x in flow if j == k) for k in range(n)] == demand
        moved = sum(x for i, j, x in flow if i != j)
        assert moved == sum(max(0, s - d) for s, d in zip(supply, demand))
    # A dear direct way is avoided by taking earlier flow back.
    cost = [[0, 1], [1, 9]]
    assert sum(x * cost[i][j] for i, j, x in cheapest_flow([1, 1], [1, 1], lambda i, j: cost[i][j])) == 2


def test_shards_become_even(spark, tmp_path):
    rng = random.Random(10)
    rows = odd_corpus() + [(3000 + i, prose(rng, rng.randrange(1, 60)), rng.choice("aaaabc"))
                           for i in range(900)]
    found = reshard(frame(spark, rows), source_shard(4), 4).cache()
    out = found.collect()
    assert ordered((r.doc_id, r.text, r.source) for r in out) == ordered(rows)
    size, slots = Counter(), defaultdict(list)
    for r in out:
        assert r["size"] == len((r.text or "").encode()) + 1
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(size.values()) / 4
    assert len(size) == 4 and max(abs(x - mean) for x in size.values()) < 0.02 * mean
    touched = rewrite_affected(found, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.count() == found.filter(F.col("shard").isin(touched)).count()
    assert reshard(frame(spark, []), source_shard(4)).count() == 0


def test_shards_of_a_mix_hold_every_source(spark, tmp_path):
    rng = random.Random(4)
    rows = [(k, prose(rng, rng.choice([5, 20, 80])), rng.choice("aaab")) for k in range(4000)]
    docs = frame(spark, rows).withColumn("slot", F.lit("x"))
    mixed_documents(docs).write.parquet(str(tmp_path / "mix"))
    mix = spark.read.parquet(str(tmp_path / "mix"))
    found = dict(STAGES)["shards"](spark, mix, "")
    assert found.columns == [c for c in docs.columns if c not in ("shard", "slot")] + ["shard", "slot"]
    assert found.filter("size <> 7").isEmpty()  # the corpus's own column
    words = F.sum(F.size(F.split("text", " ")))
    share = {r.source: r.n for r in mix.groupBy("source").agg(words.alias("n")).collect()}
    expected = share["b"] / sum(share.values())
    shards = found.groupBy("shard").agg(F.sum(F.when(F.col("source") == "b", F.size(F.split("text", " "))))
                                        .alias("b"), words.alias("n")).collect()
    assert len(shards) == 16 and all(abs(r.b / r.n - expected) < 0.15 for r in shards)


def test_stages_keep_the_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert [name for name, _ in STAGES] == ["toxicity", "near duplicates", "benchmark leaks",
                                            "source mix", "shards"]
    result = run(spark, odd)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert result.select("doc_id").distinct().count() < docs.select("doc_id").distinct().count()
