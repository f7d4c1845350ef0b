"""Jobs and reports over a folder of retention tables, one function per job.

Each report takes ``(spark, tables_dir)`` plus keyword parameters and
returns a lazy DataFrame; jobs that must persist results also write them.
"""
