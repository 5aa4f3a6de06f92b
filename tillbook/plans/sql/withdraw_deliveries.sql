WITH marked AS (
    SELECT *, source = 'retail_data1' AND loaded_at >= DATE '2024-11-01' AND loaded_at < DATE '2024-12-01' AS faulty
    FROM assessed_reports
),
led AS (
    SELECT *, place = 1 AS before, place = min(place) FILTER (NOT faulty) OVER (PARTITION BY sale) AS after FROM marked
)
SELECT source, row_no, transaction_id, transaction_date, revenue,
       CASE WHEN before AND after THEN 'kept' WHEN before THEN 'withdrawn' ELSE 'restored' END AS outcome
FROM led
WHERE broken_rule IS NULL AND (before OR after)
