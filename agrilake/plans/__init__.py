"""Ready-made jobs. Each takes ``(spark, table_dir)``, where ``table_dir`` holds the source
tables as Parquet (``crop_yield_raw``, ``retail_orders``, ``zone_map``), and returns a
DataFrame. Jobs that publish data write under the session's work folder
(``agrilake.sources.storage.work_dir``) and return what they wrote, read back."""
