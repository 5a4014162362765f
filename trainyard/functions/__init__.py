"""Scalar functions.

Unless noted otherwise, these take and return Spark SQL expression strings, which can be saved with
a fitted transform, used in ``selectExpr``, ``where`` or custom queries, and run natively in the JVM.
"""
