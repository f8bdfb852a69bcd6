"""Ready-to-run corpus jobs over ``<location>/<table>.parquet`` with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.decontamination import find_leaks
from shopsight.llm.filter_audit import audit_filters
from shopsight.llm.line_runs import remove_line_runs
from shopsight.llm.mixing import mix_sources
from shopsight.llm.ngram_join import near_duplicates
from shopsight.llm.personal_data import pseudonymize
from shopsight.llm.piece_encoding import encode_pieces
from shopsight.llm.quality_rules import rate_quality
from shopsight.llm.repeated_windows import remove_repeats
from shopsight.llm.sharding import reshard, source_shard
from shopsight.llm.token_alignment import rate_alignment
from shopsight.llm.token_counts import count_tokens
from shopsight.llm.toxicity import score_toxicity


def documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    return count_tokens(documents(spark, location), tokenizer_file("byte_bpe_50k.json"))


def piece_encodings(spark: SparkSession, location: str) -> DataFrame:
    """Number and hashes of the ids and of the text that they decode to."""
    encoded = encode_pieces(documents(spark, location), tokenizer_file("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, location: str) -> DataFrame:
    return rate_alignment(documents(spark, location), tokenizer_file("byte_bpe_50k.json"),
                          tokenizer_file("piece_bpe_32k.model"))


def filter_losses(spark: SparkSession, location: str) -> DataFrame:
    return audit_filters(documents(spark, location),
                         spark.read.parquet(f"{location}/labels.parquet"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    return score_toxicity(documents(spark, location),
                          spark.read.parquet(f"{location}/labels.parquet"))


def pseudonymized_documents(spark: SparkSession, location: str) -> DataFrame:
    """The key comes from ``PSEUDONYM_KEY``; without one, texts get the pseudonyms of a test key."""
    key = os.environ.get("PSEUDONYM_KEY", "shopsight test key").encode()
    return pseudonymize(documents(spark, location), key)


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    return (mix_sources(documents(spark, location))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    return rate_quality(documents(spark, location)).drop("n_boilerplate_words")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    return find_leaks(documents(spark, location),
                      spark.read.parquet(f"{location}/benchmark.parquet"))


def documents_without_line_runs(spark: SparkSession, location: str) -> DataFrame:
    return remove_line_runs(documents(spark, location))


def repeated_windows(spark: SparkSession, location: str) -> DataFrame:
    return remove_repeats(documents(spark, location), with_bytes=False)


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    return near_duplicates(documents(spark, location))


def even_shards(spark: SparkSession, location: str) -> DataFrame:
    """Documents laid out by source, brought to 16 shards of equal size."""
    text_crc32 = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return (reshard(documents(spark, location), source_shard(16), 16)
            .select("doc_id", "size", text_crc32.alias("text_crc32"), F.lit("bytes").alias("law"),
                    "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard"))
