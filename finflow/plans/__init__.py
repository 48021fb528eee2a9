"""Report jobs: one function per dashboard table.

Every job takes ``(spark, data_dir, **parameters)``; ``data_dir`` holds one
Parquet dataset per table.  Jobs return lazy DataFrames; jobs that publish
tables write them under the session's shared checkpoint directory unless given
an output folder.
"""
