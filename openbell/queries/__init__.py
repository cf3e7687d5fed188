"""Predefined queries. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

A query derives only the columns it needs from the raw inputs and does not persist any tables.
"""
