"""haulage: fleet-dispatch analytics on Spark.

Counts available trucks and required trucks per city in 10-second event-time
windows, pairs supply and demand results that lie within a time tolerance, and
keeps a running total of the tasks each city's trucks can serve.  The same
DataFrame operators run over stored topic history (batch) and over live landing
folders (Structured Streaming).
"""

__all__ = ["config", "schemas"]
