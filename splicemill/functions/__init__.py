"""Spark SQL expression builders.

Each takes and returns SQL expression strings, for use in ``selectExpr``, ``where`` and ``F.expr``.
"""
