"""Document keys, and helpers for filtering documents and joining results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from larder.storage.filesystem import read_paths

#: A document's composite key in intermediate tables: its non-null id and a hash of its text.
DOC_KEY = ["id", "tag"]
#: Replaces a null id, so that it matches in joins and sorts last.
NULL_ID_SENTINEL = 2**63 - 1
#: Maximum size of the prefilter bitmap in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 2**22


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return read_paths(spark, [f"{data_dir}/{name}.parquet"])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, derived from ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text_or_empty()).alias("tag"),
    ]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the document key and text."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def join_results(docs: DataFrame, results: DataFrame, few: bool = False) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``DOC_KEY``.

    Result columns are null for unmatched rows. The columns of ``docs`` get temporary aliases to
    avoid name collisions. Set ``few`` when materialised results cover only a few documents, so
    that ``prefilter_by_keys`` lets the others bypass the shuffle.
    """
    result_cols = [name for name in results.columns if name not in DOC_KEY]
    alias_to_name = {
        f"carried_{index}": name for index, name in enumerate(docs.columns)
    }
    keyed_docs = docs.select("*", *key_columns()).toDF(*alias_to_name, *DOC_KEY)
    if few:
        candidates = prefilter_by_keys(keyed_docs, results).join(
            results.hint("merge"), DOC_KEY, "left"
        )
        joined = candidates.unionByName(
            prefilter_by_keys(keyed_docs, results, "left_anti"),
            allowMissingColumns=True,
        )
    else:
        joined = keyed_docs.join(results, DOC_KEY, "left")
    doc_cols = [
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in result_cols
    ]
    return joined.select(*doc_cols, *result_cols)


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose ``DOC_KEY`` is in ``keys``, leaving columns unchanged."""
    return _filter_by_key(docs, keys, "left_semi")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``DOC_KEY`` is in ``keys``, leaving columns unchanged."""
    return _filter_by_key(docs, keys, "left_anti")


def prefilter_by_keys(
    texts: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``DOC_KEY`` is in ``keys``, plus false positives; an anti join keeps the rest.

    Broadcasts a bitmap of bounded size, so a subsequent exact join has few texts left to shuffle.
    """
    key_hash = xxhash64(*DOC_KEY)
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    is_bit_set = (col("word") == word_index) & (bit_get("bits", bit_index) == 1)
    return texts.join(broadcast(bitmap), is_bit_set, how)


def deduplicate_by_id(docs: DataFrame, among: DataFrame) -> DataFrame:
    """Deterministically deduplicate ``docs`` by ``doc_id``, keeping all rows with a null id.

    ``among`` is a superset of ``docs``. If a scan of its id column finds no duplicates, ``docs``
    is returned as is, without shuffling any text.
    """
    id_counts = among.select("doc_id").dropna().groupBy("doc_id").count()
    if id_counts.where(col("count") > 1).isEmpty():
        return docs
    keyed_docs = docs.select(struct("*").alias("row"), "doc_id")
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        keyed_docs.dropna(subset="doc_id")
        .withColumn("rank", rank)
        .where(col("rank") == 1)
    )
    return deduplicated.select("row.*").union(docs.where(col("doc_id").isNull()))


def _filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(struct("*").alias("row"), *key_columns())
    return keyed_docs.join(keys.select(*DOC_KEY), DOC_KEY, how).select("row.*")
