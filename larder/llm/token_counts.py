"""Count the tokens in each document without generating token ids.

Each document is reduced to its pre-token frequencies. Every distinct pre-token in the corpus is
tokenized once, and its subword count is joined back to those frequencies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    octet_length,
    sha2,
    when,
)

from larder.llm.documents import DOC_KEY, join_results, select_key_and_text
from larder.llm.tasks import Columns, map_text_blocks
from larder.llm.tokenizer import Encoder, broadcast_tokenizer
from larder.llm.working import store

#: Maximum number of pre-tokens to broadcast.
COMMON_PRE_TOKENS = 200_000
#: Length of a hex SHA-256 digest. Pre-tokens at least this long use their digest as the join key.
_DIGEST_BYTES = 64


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    n_common: int = COMMON_PRE_TOKENS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, both 0 for null or empty text.

    No special tokens are added; any that appear literally in a text are counted as the tokenizer
    library counts them. Each row gets the count for its own text, including duplicates and rows
    with a null id. Long texts are not truncated, empty input gives empty output, and added columns
    overwrite existing columns of the same name.

    The ``n_common`` most frequent pre-tokens, whatever their length, use a broadcast join. Only
    rare ones are shuffled, which avoids hot keys and moves only a small part of the corpus.
    """
    get_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = select_key_and_text(docs)
    subword_counts = store(_count_subword_tokens(texts, get_encoder))
    common_lookup = (
        subword_counts.orderBy(desc("occurrences"))
        .limit(n_common)
        .select("pre_token", "n_pieces")
    )
    # Sum common pre-tokens into one token count per document; rare ones keep their frequency.
    rare_pre_token = when(col("n_pieces").isNull(), col("pre_token")).alias("pre_token")
    partial_counts = store(
        _count_pre_tokens(texts, get_encoder)
        .join(broadcast(common_lookup), "pre_token", "left")
        .groupBy(*DOC_KEY, rare_pre_token)
        .agg(F.sum(col("frequency") * coalesce("n_pieces", lit(1))).alias("amount"))
    )
    common_counts = partial_counts.where(col("pre_token").isNull()).select(
        *DOC_KEY, "amount"
    )
    rare_counts = partial_counts.join(subword_counts, "pre_token").select(
        *DOC_KEY, col("amount") * col("n_pieces")
    )
    byte_counts = texts.select(
        *DOC_KEY, octet_length("text").cast("long").alias("n_bytes")
    )
    totals = (
        byte_counts.unionByName(
            common_counts.union(rare_counts), allowMissingColumns=True
        )
        .groupBy(*DOC_KEY)
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            # Duplicate rows each contribute the same counts, so divide by the number of rows.
            expr("coalesce(sum(amount), 0) div count(n_bytes)").alias("n_tokens"),
        )
    )
    return join_results(docs, totals)


def _count_subword_tokens(
    texts: DataFrame, get_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and subword count ``n_pieces``."""

    def count_occurrences(block: pa.RecordBatch) -> Columns:
        value_counts = get_encoder().pre_tokens(block["text"]).values.value_counts()
        return {
            "text": value_counts.field("values"),
            "occurrences": value_counts.field("counts"),
        }

    def count_subwords(block: pa.RecordBatch) -> Columns:
        return {
            "pre_token": block["text"],
            "occurrences": block["occurrences"],
            "n_pieces": get_encoder().count_pieces(block["text"]),
        }

    block_counts = map_text_blocks(
        texts.select("text"), count_occurrences, "text string, occurrences long"
    )
    corpus_counts = block_counts.groupBy("text").agg(
        F.sum("occurrences").alias("occurrences")
    )
    schema = "pre_token string, occurrences long, n_pieces long"
    return _hash_long_pre_tokens(map_text_blocks(corpus_counts, count_subwords, schema))


def _count_pre_tokens(
    texts: DataFrame, get_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Return the frequency of each pre-token in each row."""

    def count_frequencies(block: pa.RecordBatch) -> Columns:
        pre_tokens = get_encoder().pre_tokens(block["text"])
        encoded = pre_tokens.values.dictionary_encode()
        packed_keys = pre_tokens.owners() << 32 | encoded.indices.to_numpy()
        unique_keys, frequency = np.unique(packed_keys, return_counts=True)
        return {
            **{name: block[name].take(unique_keys >> 32) for name in DOC_KEY},
            "pre_token": encoded.dictionary.take(unique_keys & 0xFFFFFFFF),
            "frequency": frequency,
        }

    schema = "id long, tag long, pre_token string, frequency long"
    return _hash_long_pre_tokens(map_text_blocks(texts, count_frequencies, schema))


def _hash_long_pre_tokens(df: DataFrame) -> DataFrame:
    """Replace each long ``pre_token`` with a digest that cannot collide with a shorter one."""
    digest = when(octet_length("pre_token") >= _DIGEST_BYTES, sha2("pre_token", 256))
    return df.withColumn("pre_token", coalesce(digest, "pre_token"))
