"""logsift: security-log analytics on Spark.

Loads and cleans collector logs and raw CSV log files, profiles and counts
events, derives per-address behavioural features (gaps between events,
ten-minute burst counts, hour-of-day density, peak hours) and trains and
evaluates a class-balanced logistic-regression detector with exact,
seeded splits and metrics.  Every operator is a DataFrame -> DataFrame
function built from Spark SQL expressions, windows, aggregates and MLlib.
"""

__version__ = "0.1.0"
