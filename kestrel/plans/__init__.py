"""Jobs over a data folder: each ``*_job(spark, data_dir, ...)`` reads the tables it
needs, runs the work as one Spark plan and returns the result DataFrame."""
