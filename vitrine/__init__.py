"""vitrine: retail catalogue analytics on Spark.

Turns landed marketplace responses into a star schema, moves entity tables
through CSV snapshots, message topics and JDBC, enforces the warehouse's type,
key and reference rules with quarantine, and answers sales questions (totals,
top-N with Others, shares, yearly forecasts) as DataFrame functions.
"""

__version__ = "0.1.0"
