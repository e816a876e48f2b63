"""End-to-end jobs over the project's tables.

Each job has a DataFrame-level function (input frames in, result frame out) and a function of
``(spark, tables_dir)`` that opens the tables it needs and runs the job over all of their rows.
"""
