"""Axlemart builds a star schema and reports from messy vehicle data using Apache Spark.

``functions``, ``operators``, ``sources``, ``sinks``, ``storage`` and ``plans`` are general purpose.
``vehicles`` defines the warehouse, and ``reports``, ``quality``, ``incremental``, ``streaming`` and
``models`` build on it. In each of these, ``jobs`` contains the ``(spark, data_dir)`` entry points.
"""

__version__ = "0.1.0"
