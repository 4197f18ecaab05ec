"""rarecatch: a Spark-native engine for finding rare events in payment tables.

It lands raw files, cleans, validates, splits and encodes transactions, rebalances
the classes with a distributed SMOTE, tunes and selects classifiers by recall,
publishes versioned model bundles, and scores tables and streams with them.
"""

__version__ = "0.1.0"
