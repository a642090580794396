"""Column expressions composed entirely of Spark built-in functions, with no Python UDFs."""
