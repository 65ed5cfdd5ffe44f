"""Build dense grids for reports that must show every day, or every ingredient, per store.

Each grid is a Cartesian product. The large side stays partitioned, the work is proportional to the
output row count, and nothing that grows with the store chain is collected or broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, sequence, xxhash64

from larder.session import get_shuffle_partitions

# Buckets are hash-partitioned, so many per task are needed to balance the load.
_BUCKETS_PER_TASK = 32


def cross_join_dates(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct dates in the single-column ``calendar``.

    The dates are aggregated into one array of bounded size: a century has only 36,525 days.
    """
    (date_col,) = calendar.columns
    return _repartition_for_explode(df).withColumn(
        date_col, explode(calendar.agg(collect_set(date_col)).scalar())
    )


def cross_join_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``items``, which may be of any size.

    Rows are hashed into buckets by their first column and ``items`` is replicated to every bucket,
    which avoids hot keys. Spark's size estimate ignores the replication, so a join hint prevents
    it from broadcasting the replicated side.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = lit(_BUCKETS_PER_TASK * num_partitions).cast("long")
    bucketed = df.withColumn("_bucket", pmod(xxhash64(df.columns[0]), num_buckets))
    replicated = items.withColumn("_bucket", explode(sequence(lit(0), num_buckets - 1)))
    grid = bucketed.repartition(num_partitions, "_bucket").join(
        replicated.hint("shuffle_hash"), "_bucket"
    )
    return grid.drop("_bucket")


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition before an explode, since Spark sizes tasks by input and would create too few."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))
