"""End-to-end jobs that read a data directory and return their result as a DataFrame.

Every job takes `(spark, data_dir)`, where `data_dir` holds the tables in `schemas.TABLE_SCHEMAS`.
Jobs that write output also take `out_dir`, the root of their `Workspace`. It defaults to a new
directory; reusing one resumes or updates the earlier run. Other settings are keyword arguments.
Setting `every` to a trigger interval, such as "2 minutes", keeps a streaming job running after
it has processed the available input.

Each job module has a companion `_sql` module with equivalent DuckDB reference queries where
possible. The tests compare the results of the two.
"""
