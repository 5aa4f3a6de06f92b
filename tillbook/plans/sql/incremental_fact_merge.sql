-- A report is in the fact from its own load until the first load that brings a better report of its sale.
WITH spans AS (
    SELECT *,
           1 + (loaded_at >= DATE '2023-12-01')::INTEGER + (loaded_at >= DATE '2024-06-01')::INTEGER
               + (loaded_at >= DATE '2024-12-01')::INTEGER AS arrival,
           min(arrival) OVER (PARTITION BY sale ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS overturn
    FROM assessed_reports
    QUALIFY broken_rule IS NULL AND (overturn IS NULL OR overturn > arrival)
)
SELECT arrival AS load_no, source, row_no, 'insert' AS change, transaction_id, revenue FROM spans
UNION ALL
SELECT overturn, source, row_no, 'delete', transaction_id, revenue FROM spans WHERE overturn IS NOT NULL
