"""Score transcripts by their RNA-seq splice-junction support, on Spark.

``sources`` parses raw files into typed rows, ``operators`` and ``learning`` transform DataFrames,
``jobs`` and ``streaming`` add persistence and recovery, and ``queries`` wires them all to a folder
of landing tables. ``plans``, ``functions`` and ``storage`` provide shared utilities.
"""

__version__ = "0.1.0"
