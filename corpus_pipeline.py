"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of every group of near duplicates stays, documents that hold
benchmark passages go, sources are mixed to their target weights, and the mix is put into even
shards. Every stage reads what the one before it has written.

Texts that are null or empty pass the filters and are left out of the mix, which counts words.
Rows without an id are never near duplicates or leaks. Of repeated rows one stays. Other columns
are carried along, and no documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.llm.decontamination import decontaminate
from shopsight.llm.mixing import mixed_documents
from shopsight.llm.ngram_join import keep_one_of_each_group
from shopsight.llm.sharding import file_shard, reshard
from shopsight.llm.toxicity import drop_toxic
from shopsight.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that each source gets its share of the words; small sources repeat."""
    return mixed_documents(docs)


def evenly_sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` (16 of equal size, moved from the files of the mix) and ``slot``.

    Each file holds all sources in their shares, and so does each shard. Columns that have these
    names already are replaced; ``size`` and ``old_shard`` are kept.
    """
    kept = {f"_{c}": c for c in ("size", "old_shard") if c in docs.columns}
    moved = reshard(docs.withColumnsRenamed({c: k for k, c in kept.items()}), file_shard(16), 16)
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    return moved.drop(*kept.values()).withColumnsRenamed(kept).select(*names, "shard", "slot")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmark_leaks),
    ("source mix", mixed_to_weights),
    ("shards", evenly_sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, keeping each result in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
