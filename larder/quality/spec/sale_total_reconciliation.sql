SELECT transaction_id,
       CASE WHEN headers IS NULL THEN 'no_header'
            WHEN lines IS NULL THEN 'no_lines'
            WHEN headers > 1 THEN 'repeated_header'
            WHEN header_total IS NULL OR lines_total IS NULL THEN 'missing_amount'
            WHEN abs(header_total - lines_total) > 0.005 THEN 'total_mismatch' END AS problem,
       ifnull(headers, 0) AS header_count, ifnull(lines, 0) AS line_count, header_total, lines_total
FROM (SELECT transaction_id, count(*) AS headers, max(total_amount) AS header_total
      FROM raw_transactions GROUP BY 1)
FULL JOIN (SELECT transaction_id, count(*) AS lines, sum(line_total) AS lines_total
           FROM raw_transaction_lines GROUP BY 1) USING (transaction_id)
WHERE transaction_id IS NOT NULL AND problem IS NOT NULL
