"""People-analytics engine on Spark.

Raw HR tables (employees, workforce events, pay, reviews, surveys, succession plans and a monthly
change feed of the employee record) become staged views, a star schema with Type 2 employee history,
monthly stock and flow marts, point-in-time feature tables for retention models, survival and
distribution statistics, data-quality checks and reconciliation reports.

Every job is a function from DataFrames to DataFrames written with built-in Spark SQL expressions, so
Catalyst plans it and the work runs on the executors.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
