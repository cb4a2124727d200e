"""Scalar expression builders.

Each function takes and returns Spark SQL expression strings, for use in `selectExpr`, `where` or `F.expr`.
A string is sent to the JVM in one call, which keeps plans with dozens of measures quick to build.
"""
