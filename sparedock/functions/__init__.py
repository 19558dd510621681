"""Scalar Spark SQL expression builders for the delivery format.

Functions take and return SQL expression strings for use with ``selectExpr``, ``where`` or ``expr``. A catalog
generates hundreds of expressions, and strings need only one JVM call per projection, whereas
``Column`` objects need several calls per operator. All expressions use only built-in Spark functions.
"""
