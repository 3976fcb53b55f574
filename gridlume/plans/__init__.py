"""Named queries over a data directory.

Each is a function ``(spark, data_dir) -> DataFrame`` that wires input tables to operators and jobs. Queries that
write output take a ``destination``, which defaults to a new directory under ``spark.checkpoint.dir``; their docstrings
list the outputs. Where a query can be expressed in SQL, an accompanying ``<NAME>_SQL`` constant holds the DuckDB
equivalent for the default parameters, and the tests check that the results match.

Unless a query documents otherwise, all rows are included, even duplicates; names are matched exactly; days and months
are in UTC; and statistics ignore null, NaN and infinite values, returning null if no values remain.
"""
