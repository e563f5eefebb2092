"""End-to-end jobs and reports, each taking ``(spark, data_dir)`` plus keyword options.

``data_dir`` is a directory of input tables or a state directory maintained by the refresh jobs.
Jobs that write output take ``out_dir`` or ``state_dir``; if omitted, they do a trial run in a new
directory under ``spark.checkpoint.dir``. Each module has a matching ``*_sql.py`` with equivalent
DuckDB queries that the tests use as a reference.
"""
