SELECT city, purchase_location, fsum(revenue) AS total_revenue,
       CASE WHEN round(sum(total_revenue) OVER whole_city, 6) <> 0
            THEN total_revenue / sum(total_revenue) OVER whole_city END AS city_share
FROM retail_cleaned
WHERE city IS NOT NULL AND purchase_location IS NOT NULL
GROUP BY city, purchase_location
WINDOW whole_city AS (PARTITION BY city)
