"""Subscriber churn analytics on Spark.

DataFrame operators and batch and streaming jobs that profile a labelled
subscriber extract, fill and validate its gaps, encode and rank features,
train and tune a churn classifier, evaluate it, and score new requests from a
saved bundle.  Column roles are parameters (see :mod:`churnflow.roles`), row
data stays on the executors, and only fitted state or one-row summaries ever
reach the driver.

Importing the package starts no Spark session.
"""

__all__ = ["roles"]
