"""A workout data warehouse for a gym chain, built on Apache Spark.

Every job is a function of ``(spark, source)`` that returns a DataFrame. Batch jobs live in
``pulsemart.plans`` and streaming jobs in ``pulsemart.streaming``.
"""
