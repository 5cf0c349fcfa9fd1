"""churnlens: customer churn and retention analytics on Spark.

Every operator takes and returns DataFrames. Customer rows are reduced to
count tables by Spark (partial + final aggregation); only small, bounded
tables (rules, models, count tables, replicate statistics) reach Python code.
"""

__version__ = "0.1.0"
