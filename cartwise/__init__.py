"""cartwise: household shopping-panel analytics on Spark.

From four panel tables (households, trips, purchase lines and products)
the library computes shopping cadence and lapses, share of wallet and
retailer loyalty, cohort demographics, monthly basket and price trends,
private-label share and spending by size-adjusted income band.  Every
analysis is a function from DataFrames to a DataFrame; :mod:`cartwise.jobs`
wraps each as a job over a panel folder.
"""

__version__ = "0.1.0"
