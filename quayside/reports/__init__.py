"""Business reports.

Each report takes a SparkSession and a location, which is either a loaded warehouse or an archive of raw feeds.
"""
