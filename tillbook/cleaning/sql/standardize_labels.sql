SELECT source, row_no,
       CASE
           WHEN lower(category) IN ('elec', 'electronics') THEN 'Electronics'
           WHEN lower(category) IN ('cloth', 'clothing') THEN 'Clothing'
           WHEN lower(category) IN ('furn', 'furniture') THEN 'Furniture'
           WHEN lower(category) IN ('home', 'home appliances') THEN 'Home Appliances'
           ELSE 'Unknown'
       END AS category,
       upper(purchase_location[1]) || lower(purchase_location[2:]) AS purchase_location,
       cities.title AS city,
       CASE methods.title WHEN 'Upi' THEN 'UPI' WHEN 'Netbanking' THEN 'NetBanking' ELSE methods.title END
           AS payment_method
FROM stripped_feed_rows
LEFT JOIN title_cases cities ON cities.text = city
LEFT JOIN title_cases methods ON methods.text = payment_method
