"""Column expressions: parsing, time buckets, scores and display labels.

Every function returns a native Spark ``Column``, so the expressions stay
inside whole-stage code generation; none of them is a Python UDF.
"""
