"""SQL expression builders. All expressions use Spark's built-in functions and run in the JVM.

Builders take and return Spark SQL strings, so they can be nested and used in ``selectExpr``, ``where`` and
``spark.sql``. Spark parses a whole expression in one JVM call, whereas each ``Column`` operator takes a dozen.
"""
