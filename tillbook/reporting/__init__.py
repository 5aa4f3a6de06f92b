"""KPI tables and dashboard data. Every function takes the cleaned fact table or any subset of it."""
