"""Built-in queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that run a job point it at scratch locations and return its stored output. Each module has
a matching `*_sql.py` with equivalent DuckDB SQL, used to verify the results independently.
"""
