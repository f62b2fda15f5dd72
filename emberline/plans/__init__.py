"""Batch jobs. Each job is a function that takes a SparkSession and the location of the input tables."""
