SELECT source, loaded_at::DATE - days_back::INTEGER AS window_start, count(*) AS row_count,
       count(*) FILTER (NOT successful) AS not_successful,
       count(*) FILTER (dated.transaction_date IS NULL) AS bad_dates,
       count(*) FILTER (price IS NULL) AS no_price,
       count(*) FILTER (quantity IS NULL OR quantity <= 0) AS bad_quantities
FROM sale_reports
JOIN normalize_dates dated USING (source, row_no), range(7) week(days_back)
GROUP BY ALL
