"""Ready-made jobs over the event tables.  Each takes ``(spark, data_dir)``."""
