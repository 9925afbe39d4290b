"""Row-level logic, written as Spark SQL expressions.

Every helper takes and returns SQL expression strings, for use in ``selectExpr``, ``where`` and
``functions.expr``. The expressions run entirely in the JVM and can be nested in higher-order function lambdas.
"""
