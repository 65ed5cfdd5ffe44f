"""Reconciliation checks for amounts and quantities that are recorded in two places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from larder.functions.measures import HALF_CENT, zero_if_null
from larder.gold.waste import IS_WASTE
from larder.operators.running import add_running_aggregates

#: Maximum absolute difference at which two quantities are considered equal.
QUANTITY_TOLERANCE = 0.001


def find_unbalanced_sales(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Return sales whose header and lines disagree, each labeled with the first check it fails.

    The tables are unioned and aggregated instead of joined, so duplicates cause no fan-out.
    """
    headers = transactions.selectExpr(
        "transaction_id", "true AS is_header", "total_amount"
    )
    line_amounts = lines.selectExpr(
        "transaction_id", "false AS is_header", "line_total"
    )
    difference = F.abs(col("header_total") - col("lines_total"))
    problem = (
        when(col("header_count") == 0, "no_header")
        .when(col("line_count") == 0, "no_lines")
        .when(col("header_count") > 1, "repeated_header")
        .when(difference.isNull(), "missing_amount")
        .when(difference > HALF_CENT, "total_mismatch")
    )
    sales = (
        headers.unionByName(line_amounts, allowMissingColumns=True)
        .where("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            count_if("is_header").alias("header_count"),
            count_if(~col("is_header")).alias("line_count"),
            F.max("total_amount").alias("header_total"),
            F.sum("line_total").alias("lines_total"),
        )
    )
    classified_sales = sales.select(
        "transaction_id", problem.alias("problem"), *sales.columns[1:]
    )
    return classified_sales.where("problem IS NOT NULL")


def find_balance_gaps(ledger: DataFrame) -> DataFrame:
    """Return ledger entries whose balance is not the batch's previous balance plus the change.

    Duplicate entries are adjacent in the sort order, so deduplication reuses the same sort.
    """
    order_cols = ["transaction_date", "ledger_id", "quantity_change", "quantity_after"]
    entries = ledger.select("batch_id", *order_cols).dropna()
    entry = struct(*order_cols)
    return (
        add_running_aggregates(
            entries, ["batch_id"], order_cols, latest={"previous": entry}
        )
        .where(~col("previous").eqNullSafe(entry))
        .select(
            *entries.columns,
            zero_if_null("previous.quantity_after").alias("previous_after"),
        )
        .selectExpr("*", "quantity_after - previous_after - quantity_change AS gap")
        .where(F.abs("gap") > QUANTITY_TOLERANCE)
    )


def reconcile_waste_log(movements: DataFrame, waste_log: DataFrame) -> DataFrame:
    """Compare ledger and waste log quantities for each day, store and ingredient."""
    key_cols = ["store_id", "ingredient_id"]
    booked = movements.where(IS_WASTE).selectExpr(
        "transaction_date AS waste_date",
        *key_cols,
        "-coalesce(quantity_change, 0) AS booked",
    )
    logged = waste_log.selectExpr(
        "waste_date", *key_cols, "coalesce(quantity_wasted, 0) AS logged"
    )
    difference = F.abs(col("ledger_quantity") - col("logged_quantity"))
    outcome = (
        when(col("logged_quantity").isNull(), "ledger_only")
        .when(col("ledger_quantity").isNull(), "log_only")
        .when(difference <= QUANTITY_TOLERANCE, "matched")
        .otherwise("different")
    )
    return (
        booked.unionByName(logged, allowMissingColumns=True)
        .dropna(subset=key_cols)
        .groupBy("waste_date", *key_cols)
        .agg(
            F.sum("booked").alias("ledger_quantity"),
            F.sum("logged").alias("logged_quantity"),
        )
        .withColumn("outcome", outcome)
    )


def find_receipt_mismatches(order_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each order and ingredient whose received quantity does not match the ledger."""
    received = _deduplicate_with_counts(
        order_lines.where("received_date IS NOT NULL")
    ).selectExpr(
        "purchase_order_id",
        "ingredient_id",
        "double(quantity_received) AS quantity",
        "copies",
    )
    booked = _deduplicate_with_counts(
        ledger.where("transaction_type = 'purchase'")
    ).selectExpr(
        "reference_id AS purchase_order_id",
        "ingredient_id",
        "quantity_change AS quantity",
        "copies",
    )
    return _find_quantity_mismatches(
        ["purchase_order_id", "ingredient_id"], received=received, booked=booked
    )


def find_unbalanced_transfers(ledger: DataFrame) -> DataFrame:
    """Return transfers with a missing side or with different sent and received quantities."""
    sent = _deduplicate_with_counts(
        ledger.where("transaction_type = 'transfer_out'")
    ).selectExpr(
        "reference_id AS transfer_id", "-quantity_change AS quantity", "copies"
    )
    received = _deduplicate_with_counts(
        ledger.where("transaction_type = 'transfer_in'")
    ).selectExpr("reference_id AS transfer_id", "quantity_change AS quantity", "copies")
    return _find_quantity_mismatches(["transfer_id"], sent=sent, received=received)


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _find_quantity_mismatches(key_cols: list[str], **sides: DataFrame) -> DataFrame:
    """Return keys that are missing from one of the two sides or whose ``quantity`` totals differ.

    A missing side has a null total and sets ``problem`` to ``not_<side>``. If the totals match
    after removing exact duplicates, ``problem`` is ``resent``, meaning no stock was lost.
    """
    left_df, right_df = (
        df.withColumn(side, zero_if_null("quantity")) for side, df in sides.items()
    )
    totals = [
        F.sum(col(side) * col("copies")).alias(f"{side}_quantity") for side in sides
    ]

    def is_within_tolerance(left: Column, right: Column) -> Column:
        return F.abs(left - right) <= QUANTITY_TOLERANCE

    missing_side_exprs = (when(count(side) == 0, f"not_{side}") for side in sides)
    cause = when(is_within_tolerance(*map(F.sum, sides)), "resent").otherwise(
        "different"
    )
    problem = coalesce(*missing_side_exprs, when(~is_within_tolerance(*totals), cause))
    return (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(*totals, problem.alias("problem"))
        .dropna(subset="problem")
    )
