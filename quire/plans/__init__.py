"""Jobs of the form (spark, tables_dir) -> DataFrame, with SQL restatements
of their results for DuckDB."""
