"""Predefined queries over a study's landing tables.

Each query takes a SparkSession and the directory containing the tables, and returns a DataFrame.
Queries that run a job write its output to scratch space and return the stored result.
"""
