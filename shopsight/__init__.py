"""shopsight: e-commerce analytics on Apache Spark.

Every analysis is a plain function from DataFrames to a DataFrame. Money stays in exact decimals,
dates that the results depend on are explicit parameters, and ties are always broken by an entity
key, so results are the same on one core or a thousand executors.
"""

__version__ = "0.1.0"
