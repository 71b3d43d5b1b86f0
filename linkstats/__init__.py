"""linkstats: connection counts, graph analytics and launch reporting on Apache Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst can push filters into scans, prune columns and pick join
strategies. ``plans`` binds operators to named tables; ``streaming`` holds the
incremental, restart-safe variants.
"""

__version__ = "0.1.0"
