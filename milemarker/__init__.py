"""Growth analytics for a vehicle-owner app, built on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame
transformations, ``sources`` reads and writes tables, ``plans`` composes these into jobs over a
warehouse directory, and ``streaming`` incrementally updates stored tables from live feeds.
"""

__version__ = "0.1.0"
