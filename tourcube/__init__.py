"""Spark jobs that clean, warehouse, validate and analyse quarterly visitor statistics."""
