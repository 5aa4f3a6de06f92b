SELECT source, row_no, transaction_id, payment_status, place > 1 AS rescued
FROM sale_reports
QUALIFY row_number() OVER (PARTITION BY sale ORDER BY successful DESC, place) = 1
