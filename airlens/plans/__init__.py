"""Runnable queries over a folder of stored tables.

``airlens.plans.queries`` has one function per query, each taking a
``SparkSession`` and the folder that holds the tables and returning a lazy
DataFrame. ``airlens.plans.jobs`` has the jobs that write: the catalog, the
readings, snapshots, the merged catalog and the backfill.
"""
