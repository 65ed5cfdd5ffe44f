"""Reports on stock near expiry.

A batch is near expiry from its ingredient's ``expiry_countdown_days`` before its expiry date
through that date, regardless of status. Quantities come from each batch's latest snapshot.
"""

from __future__ import annotations

from larder.gold.report import Report

# Avoid a range join between batches and dates: aggregate batches by store, ingredient and expiry
# date, then explode each group over its warning period. The period is clamped to the date
# dimension's range, so an extreme countdown or expiry date adds no extra work.
_EXPIRING_CTE = """
    WITH expiring_together AS (
        SELECT store_id, ingredient_id, expiry_date, count(*) AS batches,
               sum(quantity_remaining * cost_per_unit) AS cost,
               sum(quantity_remaining) AS quantity
        FROM {dim_batches}
        WHERE expiry_date >= (SELECT min(date) FROM {dim_date})
        GROUP BY ALL
    ),
    warnings AS (
        SELECT /*+ REPARTITION({tasks} store_id, ingredient_id) */ *,
               greatest(datediff(expiry_date, (SELECT max(date) FROM {dim_date})), 0) AS least_left,
               least(datediff(expiry_date, (SELECT min(date) FROM {dim_date})),
                     expiry_countdown_days) AS most_left
        FROM expiring_together
        JOIN {dim_ingredients} USING (ingredient_id)
        WHERE expiry_countdown_days >= 0
    ),
    warning_days AS (
        SELECT *, date_sub(expiry_date, days_left) AS snapshot_date
        FROM (SELECT * FROM warnings WHERE least_left <= most_left)
        LATERAL VIEW explode(sequence(least_left, int(most_left))) AS days_left
    ),
    expiring AS (
        SELECT snapshot_date, store_id, ingredient_id,
               sum(cost) AS cost, sum(quantity) AS quantity, sum(batches) AS batches
        FROM warning_days
        SEMI JOIN {dim_date} ON date = snapshot_date
        GROUP BY ALL
    )"""

# Build the store x ingredient x date grid with salted joins: hash stores into buckets and replicate
# the ingredients to each bucket, then join the resulting pairs to the dates the same way. This
# avoids skewed join keys, keeps replication growing only with the square root of the store count,
# and lets date filters push down to the date dimension. Each pair carries its metrics in an array
# indexed by day, so the full grid is built last and is shuffled only for sorting.
_DENSE_REPORT_SQL = """,
    busy_days AS (
        SELECT store_id, ingredient_id, min(snapshot_date) AS first_day,
               sort_array(collect_list(struct(snapshot_date AS day, cost, quantity, batches)))
                   AS busy
        FROM expiring
        GROUP BY ALL
    ),
    diaries AS (
        SELECT store_id, ingredient_id, first_day,
               flatten(transform(busy, (entry, place) -> array_append(
                   array_repeat(IF(false, entry, NULL),
                                ifnull(datediff(entry.day, get(busy, place - 1).day) - 1, 0)),
                   entry))) AS diary
        FROM busy_days
    ),
    buckets AS (SELECT ceil(8 * sqrt(count(*))) + 128 FROM {dim_stores}),
    dealt_stores AS (
        SELECT /*+ REPARTITION({tasks} bucket) */
               store_id, store_name, pmod(xxhash64(store_id), (SELECT * FROM buckets)) AS bucket
        FROM {dim_stores}
    ),
    copied_ingredients AS (
        SELECT ingredient_id, ingredient_name, category,
               explode(sequence(0, (SELECT * FROM buckets) - 1)) AS bucket
        FROM {dim_ingredients}
    ),
    dealt_shelves AS (
        SELECT /*+ REPARTITION({tasks} shelf_bucket) */
               *, pmod(xxhash64(store_id, ingredient_id), (SELECT * FROM buckets)) AS shelf_bucket
        FROM dealt_stores
        JOIN copied_ingredients USING (bucket)
        LEFT JOIN diaries USING (store_id, ingredient_id)
    ),
    copied_days AS (
        SELECT date AS snapshot_date,
               explode(sequence(0, (SELECT * FROM buckets) - 1)) AS shelf_bucket
        FROM (SELECT DISTINCT date FROM {dim_date} WHERE date IS NOT NULL)
    )
    SELECT snapshot_date, store_id, store_name, ingredient_id, ingredient_name, category,
           coalesce(figures.cost, 0) AS expiring_cost,
           coalesce(figures.quantity, 0) AS remaining_quantity,
           coalesce(figures.batches, 0) AS batch_count_near_expiry,
           {run_time} AS processed_at
    FROM (
        SELECT *, get(diary, datediff(snapshot_date, first_day)) AS figures
        FROM dealt_shelves
        JOIN copied_days USING (shelf_bucket)
    )"""

_SPARSE_REPORT_SQL = """
    SELECT snapshot_date, store_id, store_name, ingredient_id, ingredient_name, category,
           coalesce(cost, 0) AS expiring_cost,
           coalesce(quantity, 0) AS remaining_quantity,
           batches AS batch_count_near_expiry
    FROM expiring
    JOIN {dim_ingredients} USING (ingredient_id)
    JOIN {dim_stores} USING (store_id)"""

EXPIRY_COST_METRICS = Report(
    name="expiry_cost_metrics",
    comment="Value, quantity and batches near expiry for every day, store and ingredient",
    query=_EXPIRING_CTE + _DENSE_REPORT_SQL,
    amount="expiring_cost",
    order=("snapshot_date", "store_id", "category", "ingredient_id"),
)

NEAR_EXPIRY = Report(
    name="near_expiry",
    comment="The rows of the expiry report that have a batch, without building the empty ones",
    query=_EXPIRING_CTE + _SPARSE_REPORT_SQL,
    amount="expiring_cost",
)
