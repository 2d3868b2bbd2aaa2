"""taxiflow: streaming and historical analytics on multi-tenant taxi-trip events, built on Spark.

Every operator is a DataFrame -> DataFrame function, so the same code serves batch jobs
and Structured Streaming queries. Sources and sinks sit at the edges (``sources``,
``streaming``); named jobs over the standard tables live in ``plans``.
"""
