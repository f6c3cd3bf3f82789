"""alertlake: a Spark-native warehouse for weather alerts.

Raw GeoJSON alert and zone feeds are flattened into a date-partitioned fact
table with one row per (alert, affected zone), kept current by daily loads,
backfills and Structured Streaming, and queried with built-in DataFrame
operations.

Subpackages:

* ``functions`` - column expressions (WKT rendering, ISO time parsing, keys)
* ``sources``   - readers for alert/zone features and raw API responses
* ``operators`` - DataFrame -> DataFrame building blocks and analytics
* ``plans``     - end-to-end jobs over a folder of raw tables
* ``streaming`` - Structured Streaming versions of the loads and counts
"""

__version__ = "0.1.0"
