"""Predefined jobs over a folder of extracts, each a function of ``(spark, data_dir)``.

Jobs that write tables use a new folder under ``spark.checkpoint.dir`` and return the data read back from it.
Each job's ``*_SQL`` constant defines its expected result in DuckDB SQL; the tests compare the two.
"""
