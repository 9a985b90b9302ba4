"""Batch jobs over release records, in which the statistics office revises published figures."""
