"""Flight-delay analytics on Spark.

Reconciles and cleans flight feeds, fits departure and arrival delay models,
flags flights predicted to be later than average, publishes the predictions
atomically, and reports on the feeds and on model quality.  Every step is a
DataFrame operation or a ``pyspark.ml`` model, so it runs on a cluster as it
runs on a laptop.
"""
