SELECT labels.payment_method, labels.purchase_location, count(*) AS attempts,
       count(*) FILTER (NOT successful) AS failures, failures / attempts AS failure_rate
FROM sale_reports
JOIN standardize_labels labels USING (source, row_no)
WHERE place = 1
GROUP BY labels.payment_method, labels.purchase_location
