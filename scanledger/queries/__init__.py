"""Entry points that expose every job and report as a function of `(spark, data_dir)`.

`data_dir` is an export: a directory with one `<table>.parquet` per table in `scanledger.schemas`. It is
treated as read-only. Jobs write to a new workspace in the cluster's shared checkpoint directory, so these
functions preview the effect of a run without modifying the installation.
"""
