SELECT city,
       sum(if(category = 'Electronics', revenue, 0)) AS electronics_revenue,
       sum(if(category = 'Clothing', revenue, 0)) AS clothing_revenue,
       sum(if(category = 'Furniture', revenue, 0)) AS furniture_revenue,
       sum(if(category = 'Home Appliances', revenue, 0)) AS home_appliances_revenue,
       sum(if(category = 'Unknown', revenue, 0)) AS unknown_revenue,
       sum(if(category IN ('Electronics', 'Clothing', 'Furniture', 'Home Appliances', 'Unknown'), 0, revenue))
           AS other_revenue,
       sum(revenue) AS total_revenue
FROM kpi_city_category
GROUP BY city
