"""tradelens: prospective trade-partner matching on Apache Spark.

Trade records say that one country exported or imported one commodity in one
year, with its weight; they never name the other side.  The library pairs the
exporters and importers of each commodity and year, orders and summarises the
pairs, keeps exports in keyed tables for lookups and repeated joins, and
streams deliveries into curated tables.  Every operator is a function from
DataFrames to DataFrames built on the public DataFrame API, so Catalyst plans
the scans, shuffles and joins.
"""

__version__ = "0.1.0"

KEY = ("comm_code", "year")
