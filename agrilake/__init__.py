"""agrilake: a Spark-native ETL and analytics library for crop-production and sales tables.

The library lands raw crop statistics, repairs and conforms them, extends them with
reproducible synthetic years, models them as a star schema (location, crop and year
dimensions around a production fact), publishes the results as files or database tables,
and fits and applies linear sales trends. Every step is a DataFrame -> DataFrame function
built from Spark SQL expressions, so Catalyst plans the work and it scales with the cluster.

Sub-packages:
    functions  column -> column helpers (text, dates, numbers, keyed random draws)
    sources    table readers, landing, CSV, per-year datasets, database loads, work folders
    operators  DataFrame -> DataFrame steps (cleaning, star schema, synthesis, sales, forecasts)
    plans      ready-made jobs taking (spark, table_dir) that chain the operators
    streaming  Structured Streaming versions of the cleaning and running totals
"""

__version__ = "0.1.0"
