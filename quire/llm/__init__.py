"""Operations that prepare text corpora for training language models.

Every operator takes and returns DataFrames.  Each module also holds the job
``(spark, tables_dir) -> DataFrame`` that applies its operator to a stored
corpus.
"""
