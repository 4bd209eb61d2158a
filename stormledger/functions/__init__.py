"""Row-level column expressions.

Like Spark's built-in functions, these accept a Column or a column name. They use only built-ins, so
they run in the JVM, and none depends on the session time zone or ANSI mode.
"""
