"""``pyspark.ml`` stages for data cleaning and feature engineering, with save and load support."""
