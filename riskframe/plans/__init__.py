"""Job entry points. Each takes a SparkSession and a data directory, applies operators and returns a DataFrame.

All jobs accept `settings`, and those that write output also accept `output_dir`.
"""
