"""Prebuilt jobs and reports over a dataset directory. Each is a function that takes `(spark, data_dir)`.

Plans that write data also take an `output` path. If it is omitted, they write under the shared checkpoint
directory, and the files are retained until the application ends.
"""
