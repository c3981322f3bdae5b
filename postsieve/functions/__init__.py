"""Row-level rules, written as Spark SQL expressions.

Each function takes SQL expression strings (usually just a column name) and returns one for use in
``selectExpr``, ``where`` or ``F.expr``. Strings can be nested freely inside array lambdas, and a large
expression is sent to the JVM in one call instead of one call per operator.
"""
