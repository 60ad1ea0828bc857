"""Building blocks for preparing language-model training text on Spark.

Nothing outside this subpackage imports it. Each module holds one operator with
its own interface and a thin job ``(spark, tables_dir) -> DataFrame`` that runs it
over a whole table.
"""
