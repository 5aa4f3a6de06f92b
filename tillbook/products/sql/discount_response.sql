SELECT category, count(*) AS sale_rows,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(quantity, discount) END AS slope,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_intercept(quantity, discount) END AS intercept,
       CASE WHEN count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1 THEN corr(quantity, discount) ** 2 END
           AS r_squared
FROM retail_cleaned
WHERE category IS NOT NULL AND discount < 1
GROUP BY category
