"""tabspark: churn-style binary classification on Spark DataFrames.

Cleaning, profiling, stratified splitting, feature preparation, logistic
regression, evaluation and batch scoring, written as DataFrame expressions
and MLlib so that every step runs distributed and scales with the cluster.
"""

__version__ = "0.1.0"
