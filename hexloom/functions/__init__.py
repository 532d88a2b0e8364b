"""Row-level expressions.

Most functions here take and return SQL expression strings, so they compose freely and work with
``selectExpr``, ``where`` and ``spark.sql``. Strings that come from the data, such as a name in an
ABI, are never interpolated into an expression.
"""
