"""Ready-made reports, one function (spark, tables_dir) per report over a folder of Parquet tables."""
