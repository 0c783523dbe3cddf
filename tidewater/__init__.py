"""Keyed event analytics on Spark DataFrames.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own expressions, window functions, joins and aggregates, so Catalyst plans the
work and Spark partitions and shuffles it.  ``tidewater.plans`` composes the
operators into ready-made jobs over the event tables; ``tidewater.streaming``
holds the Structured Streaming forms.
"""

__version__ = "0.1.0"
