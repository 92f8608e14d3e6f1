"""vitalstream: train, score and monitor a binary outcome classifier with Spark.

Batch jobs split labelled records, train and evaluate a random forest and
score tables; streaming jobs decode keyed JSON messages, score them and keep
monitoring state.  Everything is a DataFrame operation on the session given.
"""

__version__ = "0.1.0"
