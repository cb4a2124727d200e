"""Statistical models fitted to the records. Each entry point takes a SparkSession and the input directory."""
