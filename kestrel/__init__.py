"""kestrel: Spark-native jobs for rating analytics, recommendations, trip hot spots,
traffic and log reports, page and text models, property graphs and streaming counters.

Every job is a plain function over DataFrames; the ``plans`` package wires them to
tables on disk, ``streaming`` holds the Structured Streaming jobs.
"""

__all__ = ["session"]
