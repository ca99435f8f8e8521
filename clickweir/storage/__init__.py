"""Output storage: keyed tables, partitioned directories and the serving schema, all in plain Parquet.

Every write is staged and then committed by a rename, so the file system must support atomic directory
renames. A job deletes only data that it has both written and superseded during the current run; retention
of older data is left to its owner.
"""
