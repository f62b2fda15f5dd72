"""Column expressions for land cover rows and outline geometries.

Functions take Spark SQL expressions as strings. Those composed of built-ins also return strings, for
use in ``selectExpr`` and ``where``. Those backed by Arrow UDFs return a ``Column``.
"""
