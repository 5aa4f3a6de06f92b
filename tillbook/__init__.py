"""Tillbook turns messy retail sales feeds into a clean fact table, KPI reports and models using Spark."""
