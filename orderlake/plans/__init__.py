"""Runnable jobs: each reads the tables under a root folder and returns its result DataFrame.

Every function here takes `(spark, root)`, where `root` holds one
`<table>.parquet` per source table and the change log, and composes the
operators in `orderlake.operators` and `orderlake.streaming`.
"""
