"""Spark-native feature, encoding and scoring library for consumer-credit default risk.

One applicant table (train with a 0/1 label, test without) and several detail tables
(bureau credits, previous applications, monthly balances) are turned into per-applicant
features, fitted encoders, folds, exact ROC statistics and MLlib models. Every step is a
DataFrame plan; the driver only sees schemas, one-row statistics and bounded category lists.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
