"""A Spark warehouse for rain and river gauge telemetry.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
all storage I/O. ``plans``, ``streaming`` and ``models`` compose them into jobs, each of which
takes a SparkSession and the table directory and returns a DataFrame.
"""

__version__ = "0.1.0"
