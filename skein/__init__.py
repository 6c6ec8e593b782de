"""skein: prepare tabular data for machine learning and evaluate models, on Spark.

Repeatable hash samples and splits, column profiles and inferred feature schemas, fitted
feature transforms, distributed training and batch scoring, and sliced evaluation metrics,
all as DataFrame jobs that scale with the cluster.
"""

__version__ = "0.1.0"
