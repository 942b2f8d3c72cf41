"""Named queries over a directory of extracts, each a function of `(spark, data_dir)`.

Plans compose sources, operators and jobs. Those that write tables create a new warehouse under the
session's shared directory and return the data read back from it. Each module has a companion
`*_sql` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
