"""Season-by-season team and player statistics on Spark.

Loads landed statistics extracts, keeps their current versions, cleans and joins
them, derives efficiency metrics and playoff outcome labels, checks them against
game logs, and trains a class-balanced random forest that ranks teams by their
chance of a deep postseason run. Every step is a DataFrame or MLlib operation.
"""

__version__ = "0.1.0"
