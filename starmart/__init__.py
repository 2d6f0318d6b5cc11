"""starmart: an e-commerce event warehouse built as Spark DataFrame jobs.

Raw clickstream events, an item catalog and a user list go in; a checked and
cleaned event table, a star schema of purchases (``dim_users``, ``dim_item``,
``dim_date``, ``factsales``), three published marts and a set of analyses come
out. A Structured Streaming job keeps the star current as new events arrive.

Every operator is a function from DataFrames to DataFrames built on
``pyspark.sql`` built-in functions, so Catalyst plans and Tungsten runs the
work; only the warehouse, CSV and streaming modules touch storage.
"""

__version__ = "0.1.0"
