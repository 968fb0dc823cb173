"""Named reports and jobs over a folder of shop tables, each taking ``(spark, data_dir)``."""
