SELECT * FROM retail_cleaned
