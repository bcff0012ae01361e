"""Row-level expression builders that take and return Spark SQL expression strings.

Strings keep the formulas close to their mathematical notation, and a whole set of them is sent to
the JVM in one call, whereas the equivalent ``Column`` tree takes thousands. Use them with
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""
