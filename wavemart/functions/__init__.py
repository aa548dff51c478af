"""Builders for scalar expressions as Spark SQL strings.

Every function takes and returns SQL fragments for use with ``selectExpr``, ``where`` or
``F.expr``. Strings do not require a SparkSession, so questionnaires and marts can be declared as
module constants. A 150-column projection also needs far fewer JVM calls than the equivalent tree
of ``Column`` objects.
"""
