"""Analytical reports. Each entry point takes a SparkSession and the input directory."""
