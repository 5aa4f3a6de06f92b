SELECT report.source, report.row_no, report.transaction_id,
       CASE WHEN first_copy.row_no IS NULL THEN 'exact_duplicate' WHEN report.place > 1 THEN 'key_duplicate'
            ELSE report.broken_rule END AS reason,
       CASE WHEN report.place > 1 THEN kept.source END AS kept_source,
       CASE WHEN report.place > 1 THEN kept.row_no END AS kept_row_no
FROM assessed_reports report
LEFT JOIN dedup_exact first_copy USING (source, row_no)
JOIN sale_reports kept ON kept.sale = report.sale AND kept.place = 1
WHERE reason IS NOT NULL
