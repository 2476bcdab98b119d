"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, folder)``.

Queries that learn a vocabulary or classify adverts also accept ``rules``; the default vocabulary
rules suit small inputs. Queries that write data accept an ``output`` path, which defaults to a new
folder under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql.py`` with the
equivalent DuckDB SQL, and the tests compare their results.
"""
