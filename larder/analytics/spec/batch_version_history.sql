WITH daily AS (
    SELECT DISTINCT ON (batch_id, created_at) *
    FROM raw_inventory_batches
    WHERE batch_id IS NOT NULL AND created_at IS NOT NULL
    ORDER BY 2, 3, 4, 5, 6, 7, 8, 9, 10
), periods AS (
    SELECT batch_id, status, quantity_remaining, run, min(created_at) AS valid_from
    FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY created_at)
                - row_number() OVER (PARTITION BY batch_id, status, quantity_remaining
                                     ORDER BY created_at) AS run
        FROM daily
    )
    GROUP BY ALL
)
SELECT batch_id, row_number() OVER history::INT AS version_no, status, quantity_remaining,
       valid_from,
       lead(valid_from) OVER history AS valid_to
FROM periods
WINDOW history AS (PARTITION BY batch_id ORDER BY valid_from)
