"""Ready-made jobs over a folder of ``<table>.parquet`` files: ``job(spark, folder) -> DataFrame``."""
