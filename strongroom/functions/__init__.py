"""Column expressions that use only built-in Spark functions with codegen support.

Arguments typed ``str`` accept a column name or any other SQL expression.
"""
