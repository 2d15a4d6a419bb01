"""End-to-end jobs ``job(spark, data_dir) -> DataFrame`` over the Parquet tables."""
