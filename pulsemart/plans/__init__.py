"""Batch jobs, grouped by purpose.

Each job takes ``(spark, source)`` and returns a DataFrame. ``source`` is either a directory of
tables or a set of already opened tables. Jobs that write tables also take a ``target`` directory,
which defaults to a new directory in the shared workspace. Jobs never modify their source.
"""
