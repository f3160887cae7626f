"""airlens: air-quality monitoring analytics on Spark.

The library turns archived API responses (paged location listings and
per-location "latest" payloads) into a sensor catalog and labelled readings,
keeps each readings run as a snapshot partition, and answers comparisons,
trends, alerts and data-quality questions over the stored history.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst can prune columns, push filters into the
Parquet scans and plan joins and aggregations for the data at hand.
"""

__version__ = "0.1.0"
