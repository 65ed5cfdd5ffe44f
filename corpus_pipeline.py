"""Five-stage pipeline that turns raw documents into a balanced, sharded training corpus.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input schema, including any extra columns. Empty input produces empty output. See each operator's
docstring for how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm.decontamination import drop_contaminated
from larder.llm.documents import read_table
from larder.llm.jaccard import drop_near_duplicates
from larder.llm.mixing import balanced_mix_config, sample_mix
from larder.llm.quality import drop_low_quality
from larder.llm.sharding import partition_by_shard
from larder.llm.shingles import SimilarityConfig
from larder.llm.working import store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the row-level text quality rules, including null and empty texts."""
    return drop_low_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster.

    Rows with no words or a null id are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources, languages and topics.

    A null source or language is treated as its own group. Texts with no words are dropped.
    """
    return sample_mix(docs, balanced_mix_config())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard_id``, overwriting any existing value, and partition by shard."""
    return partition_by_shard(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
