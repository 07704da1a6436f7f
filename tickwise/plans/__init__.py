"""Jobs over the stored market tables.

Each public function takes a SparkSession and the root folder holding the
tables (``<root>/<name>.parquet``) and returns the job's result DataFrame.
"""
