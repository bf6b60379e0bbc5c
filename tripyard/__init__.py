"""tripyard: trip-record ELT and analytics as composable Spark DataFrame functions.

Layers
------
sources    readers with declared raw schemas, and Parquet / CSV sinks
functions  column expressions (durations, calendar parts, surrogate key text)
operators  DataFrame -> DataFrame transformations (staging, cleaning, star
           schema, reports, data quality, audits, sketches, graph, models)
plans      runnable jobs that read a folder of tables and compose operators,
           including incremental loads and upserts of partitioned tables
streaming  Structured Streaming jobs that keep silver, reports and merges
           current as trip files land
"""

__version__ = "0.1.0"
