"""Shelter outcome warehouse and reports on Spark."""
