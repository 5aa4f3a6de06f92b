SELECT output_name, header, count(records.output_name) AS row_count, coalesce(fsum(revenue), 0) AS revenue
FROM output_headers
LEFT JOIN (
    SELECT output_name, revenue FROM export_kpis UNION ALL SELECT 'retail_cleaned', revenue FROM retail_cleaned
) records USING (output_name)
GROUP BY ALL
