"""Jobs: each reads the shop tables from a folder and composes operators.

Every public job has the signature ``job(spark, tables_dir) -> DataFrame``.
"""
