"""Jobs that read the plant tables from a folder and run the operators.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``.  Jobs
that write (loads, exports, streams) put their tables in a fresh folder under
the cluster's shared checkpoint folder and return what they read back.
"""
