-- Both feeds with their delivery times, NaN being null.
SELECT * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(quantity), NULL, quantity) AS quantity)
FROM (
    SELECT 'retail_data1' AS source, * FROM retail_data1
    UNION ALL BY NAME
    SELECT 'retail_data2' AS source, * FROM retail_data2
)
