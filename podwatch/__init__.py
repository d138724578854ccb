"""podwatch: container-metric monitoring on Spark.

Turns raw counter and gauge samples into per-pod series, builds gap-filled rolling
features, trains and scores an isolation forest, confirms anomalies over consecutive
polls, and reports availability SLIs, error budgets and breach alerts. Every
operator is a function from DataFrame to DataFrame, so they compose with
``DataFrame.transform`` and run unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
