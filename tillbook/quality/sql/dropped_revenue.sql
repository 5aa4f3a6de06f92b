SELECT source, broken_rule AS reason, count(*) AS dropped_sales,
       count(revenue) FILTER (quantity > 0) AS valued_sales,
       coalesce(fsum(revenue) FILTER (quantity > 0), 0) AS revenue
FROM assessed_reports
WHERE place = 1 AND broken_rule IS NOT NULL
GROUP BY ALL
