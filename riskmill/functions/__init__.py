"""Scalar expressions built as Spark SQL strings.

Many operators apply the same formula to 25 columns. Building such a plan from ``Column`` objects
takes thousands of JVM calls; SQL strings take one per column and produce the same Catalyst tree.
Every function here takes and returns SQL strings; use ``pyspark.sql.functions.expr`` to get a
``Column``. All are independent of the session time zone and ANSI mode.
"""
