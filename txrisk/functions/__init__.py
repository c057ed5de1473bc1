"""Row-level Spark SQL expression builders.

Functions take and return SQL strings. The tables are wide, and parsing one expression per column
is far cheaper than making one JVM call per arithmetic operator.
"""
