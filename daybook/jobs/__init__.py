"""Built-in jobs that run on a directory of retail tables.

Each job takes `(spark, data_dir)`, runs part of the library end to end and returns a DataFrame.
Jobs never modify `data_dir`: all writes go to a new `Workspace`. Where a job can be expressed in
plain SQL, an equivalent DuckDB query is defined as a constant next to it, and the tests compare
the two results.
"""
