"""Named queries: functions that take ``(spark, data_dir)`` and return a result for that dataset.

Datasets are read-only. Queries that load, refresh or train run the production job against a
scratch store initialised from the dataset, and return the job's output from that store.
"""
