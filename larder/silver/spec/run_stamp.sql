-- The audit columns of a run over an extract.
SELECT TIMESTAMP '2024-04-05 00:00:00' AS processed_at, DATE '2024-04-05' AS dw_date
