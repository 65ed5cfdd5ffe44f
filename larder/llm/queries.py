"""Queries that run each corpus operator on a ``documents`` table and report a row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from larder.llm.decontamination import find_contamination
from larder.llm.documents import read_table, text_or_empty
from larder.llm.expressions import extract_words
from larder.llm.jaccard import cluster_near_duplicates
from larder.llm.licenses import distinct_labels, scan_licenses
from larder.llm.lines import drop_duplicate_lines
from larder.llm.mixing import balanced_mix_config, plan_mix
from larder.llm.quality import BASE_RULES, assess_quality
from larder.llm.sharding import write_shards
from larder.llm.shingles import SimilarityConfig
from larder.llm.substrings import remove_repeated_passages
from larder.llm.token_counts import count_tokens
from larder.llm.token_files import read_token_files, write_token_files
from larder.storage.scratch import new_scratch_path

#: The license report includes every occurrence of these phrases, even within a longer notice.
BASE_PHRASES = ("mit license", "apache license", "general public license")
#: End-of-document token id used in the token files.
END_ID = 2
#: Context length that token counts are checked against.
TOKEN_LIMIT = 512


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and report line counts and a text checksum."""
    deduplicated = drop_duplicate_lines(read_table(spark, data_dir), min_documents=10)
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it passes the prose rules, and any failures."""
    assessed = assess_quality(read_table(spark, data_dir)).select("doc_id", "quality.*")
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return assessed.select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's raking weight, sampling probability and outcome for a balanced mix."""
    mix_plan = plan_mix(read_table(spark, data_dir), balanced_mix_config())
    return mix_plan.select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        "weight",
        "probability",
        "sampled",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions, with positions for the three most common."""
    detections = col("detections")
    base_matches = F.filter(
        detections, lambda detection: detection.rule.isin(*BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        array_join(sort_array(array_union(base_matches.label, "licenses")), ",").alias(
            "labels"
        ),
        "score",
    )


def token_output(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write token files, then read them back to report each document's offset and checksum."""
    output_dir = target or new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir), output_dir, END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def sharding(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write shards, then read them back to report each document's shard assignment."""
    output_dir = target or new_scratch_path(spark, "shards")
    sharded_docs, shard_index = write_shards(read_table(spark, data_dir), output_dir)
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    assignments = sharded_docs.select("doc_id", n_bytes, "shard_id").join(
        shard_index, "shard_id"
    )
    return assignments.select(
        "doc_id", "n_bytes", "shard_id", "prefix", "depth", "shard_bytes", "oversized"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item, verbatim or with substituted values."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "matched_tokens",
        "coverage",
        "match_kind",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 4-word shingles have Jaccard similarity >= 0.85."""
    clustered = cluster_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(4, 0.85)
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents and report word counts and a checksum."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir), window=50)
    remaining_words = deduplicated.select(
        "doc_id", "n_removed", extract_words(col("text")).alias("words")
    )
    return remaining_words.select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds the context length."""
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    docs_with_counts = count_tokens(read_table(spark, data_dir))
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)
