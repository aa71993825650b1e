"""Job-postings analytics on Spark.

DataFrame-to-DataFrame operators that profile a raw postings table, clean and
deduplicate it, derive salary, date and skill features, prune sparse or
redundant columns, and report on demand and pay by category, qualification,
agency, skill and year.  Batch jobs and Structured Streaming jobs compose the
operators; every step is a built-in Spark expression so that Catalyst plans
and optimises the whole job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
