"""Ready-to-schedule jobs for a parcel carrier's feeds.

Every job takes a SparkSession and the directory containing the carrier's tables, and returns a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory specifies each job's result in plain SQL.
"""
