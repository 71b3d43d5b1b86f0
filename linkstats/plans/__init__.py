"""Jobs: operators bound to the named tables of one folder, each a function of
``(spark, tables_dir)`` returning a DataFrame. Expected-result SQL (DuckDB dialect, over the
same tables registered as views) sits beside the jobs it states, as a test of them.
"""
