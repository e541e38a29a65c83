"""quire: paper ingestion, vector indexing and similarity search on Spark.

PDF files become overlapping 500-word chunks with stable ids, chunks become
unit vectors on executors, vectors live in versioned Parquet collections,
and tables of search requests become ranked hits and reports.
"""
