"""Complete jobs: each is a function of ``(spark, data_dir)`` reading the
named input tables under ``data_dir``. The ``*_SQL`` constants beside them
state the same results in DuckDB SQL and are used by the tests."""
