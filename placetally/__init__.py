"""Extract, clean, rank and report lists of places by population with PySpark.

``functions`` contains column expressions, ``operators`` skew-tolerant DataFrame operations,
``sources`` readers and writers, ``plans`` the batch logic, ``streaming`` its streaming
equivalents, and ``jobs`` the entry points that run them on a directory of input tables.
"""

__version__ = "0.1.0"
