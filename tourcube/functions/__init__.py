"""Column expressions and naming rules. Nothing here reads data or triggers a Spark job.

Business rules are defined as Spark SQL strings so that catalog views and DataFrames can share one
definition. Their arguments are column names or other SQL expressions.
"""
