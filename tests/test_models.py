"""Models beat their baselines on held-out weeks, avoid data leakage, and handle edge cases."""

import math
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from larder.jobs import discover_jobs
from larder.models import queries
from larder.tables import Tables
from tests.support import assert_same_rows, connect_duckdb, collect_rows, run_spec_query

# Spec query for each model's expected output, excluding the prediction (the last column).
BASELINE_SPECS = {
    queries.store_revenue_forecast: "revenue_actuals_and_baselines",
    queries.ingredient_demand_forecast: "demand_actuals_and_baselines",
    queries.batch_waste_risk: "batch_waste_outcomes",
    queries.late_delivery_risk: "delivery_outcomes",
}
# Table mutations that affect only data unavailable at prediction time.
LEAKAGE_MUTATIONS = {
    queries.store_revenue_forecast: {
        "raw_transactions": "IF(transaction_datetime < '2024-03-22', store_id, NULL) AS store_id"
    },
    queries.ingredient_demand_forecast: {
        "raw_inventory_ledger": (
            "IF(transaction_date < '2024-03-29', quantity_change, -99) AS quantity_change"
        )
    },
    queries.batch_waste_risk: {"raw_inventory_ledger": """
            IF(batch_id IN (
                SELECT batch_id FROM raw_inventory_batches WHERE expiry_date < '2024-03-08'
            ), transaction_type, 'waste') AS transaction_type"""},
    queries.late_delivery_risk: {
        "raw_purchase_orders": "'CANCELLED' AS status",
        "raw_purchase_order_lines": """
            0::BIGINT AS quantity_received,
            received_date + IF(purchase_order_id IN (
                SELECT purchase_order_id FROM raw_purchase_orders WHERE order_date < '2024-03-01'
            ), 0, 30) AS received_date""",
    },
}


def _run_and_validate_model(spark, job, extract):
    """Return a model's output in pandas, after validating everything but prediction quality."""
    result_df = job(spark, extract)
    rows = collect_rows(result_df)
    assert_same_rows(
        [row[:-1] for row in rows], run_spec_query(BASELINE_SPECS[job], extract)
    )
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)
    return pd.DataFrame(rows, columns=result_df.columns)


@pytest.mark.parametrize("extract", ["sample", "large"])
@pytest.mark.parametrize(
    ("job", "loss"),
    [
        (queries.store_revenue_forecast, np.abs),
        (queries.ingredient_demand_forecast, np.square),
    ],
)
def test_forecast_beats_its_baseline(spark, extracts, job, loss, extract):
    pdf = _run_and_validate_model(spark, job, extracts[extract])
    assert (
        loss(pdf.forecast - pdf.actual).sum()
        < 0.8 * loss(pdf.baseline - pdf.actual).sum()
    )


@pytest.mark.parametrize("extract", ["sample", "large"])
@pytest.mark.parametrize("job", [queries.batch_waste_risk, queries.late_delivery_risk])
def test_risk_ranks_positive_class_above_negative_class(spark, extracts, job, extract):
    pdf = _run_and_validate_model(spark, job, extracts[extract])
    labels = pdf.iloc[:, 1]
    positive_scores = pdf.risk[labels].to_numpy()
    negative_scores = pdf.risk[~labels].to_numpy()
    assert (positive_scores[:, None] > negative_scores).mean() > 0.65
    assert pdf.risk.max() <= 1
    assert pdf.risk.mean() == pytest.approx(labels.mean(), abs=0.1)


@pytest.mark.parametrize("job", LEAKAGE_MUTATIONS)
def test_future_data_does_not_leak_into_predictions(spark, extracts, tmp_path, job):
    conn = connect_duckdb(extracts["sample"])
    for file in Path(extracts["sample"]).glob("raw_*.parquet"):
        mutation = LEAKAGE_MUTATIONS[job].get(file.stem)
        columns = f"* REPLACE ({mutation})" if mutation else "*"
        conn.sql(f"SELECT {columns} FROM {file.stem}").to_parquet(
            str(tmp_path / file.name)
        )
    before, after = (
        sorted(collect_rows(job(spark, str(path))))
        for path in (extracts["sample"], tmp_path)
    )
    assert [row[:-1] for row in after] != [row[:-1] for row in before]
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


@pytest.mark.parametrize("extract", ["awkward", "empty"])
@pytest.mark.parametrize("job", discover_jobs("models").values())
def test_model_handles_edge_case_data(spark, extracts, job, extract):
    if job in BASELINE_SPECS:
        _run_and_validate_model(spark, job, extracts[extract])
    else:
        rows = collect_rows(job(spark, extracts[extract]).drop("value"))
        assert all(
            value is not None and value == value for row in rows for value in row
        )


def test_segments_converge_to_near_optimal_clustering(spark, extracts):
    counts = run_spec_query("store_category_lines", extracts["small"])
    counts_pdf = pd.DataFrame(counts).pivot(index=0, columns=1, values=2).fillna(0)
    features = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()
    rows = sorted(collect_rows(queries.store_segments(spark, extracts["small"])))
    assert [row[:2] for row in rows] == list(counts_pdf.sum(axis=1).items())

    segments = np.array([row[2] for row in rows])
    distances = np.array([row[3] for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(features - centroids[segments], axis=1)
    )
    assert distances == pytest.approx(
        np.linalg.norm(features[:, None] - centroids, axis=2).min(axis=1)
    )

    assignments = np.array(
        [(0, *rest) for rest in product(range(4), repeat=len(features) - 1)]
    )
    explained_sum_squares = sum(
        np.square(mask @ features).sum(axis=1) / mask.sum(axis=1).clip(min=1)
        for mask in (assignments == segment for segment in range(4))
    )
    assert np.square(distances).sum() <= 1.5 * (
        np.square(features).sum() - explained_sum_squares.max()
    )


def test_transfers_do_not_exceed_batch_quantity_or_usage_before_expiry(spark, extracts):
    tables = Tables(spark, extracts["large"])
    remaining = dict(
        collect_rows(tables.silver("dim_batches"), "batch_id", "quantity_remaining")
    )
    usage_rows = run_spec_query("recent_daily_use", extracts["large"])
    daily_usage = {row[:2]: row[2] for row in usage_rows}
    received = Counter()
    transfers = (
        queries.expiry_transfer_plan(spark, extracts["large"])
        .orderBy("expiry_date")
        .collect()
    )
    assert transfers
    for transfer in transfers:
        destination_key = transfer.to_store_id, transfer.ingredient_id
        days_to_expiry = (transfer.expiry_date - tables.today).days
        remaining[transfer.batch_id] -= transfer.quantity
        received[destination_key] += transfer.quantity
        assert transfer.quantity > 0 and remaining[transfer.batch_id] > -1e-9
        assert (
            received[destination_key]
            < daily_usage[destination_key] * days_to_expiry + 1e-9
        )
        assert transfer.from_store_id != transfer.to_store_id
