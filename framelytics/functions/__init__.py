"""Column functions for timestamps, fixed-point arithmetic, bounding-box geometry and image codecs."""

# A Spark SQL expression string, for ``F.expr`` or ``selectExpr``.
Sql = str
