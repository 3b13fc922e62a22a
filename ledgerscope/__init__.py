"""ledgerscope: anti-money-laundering analytics on Apache Spark.

Operators that turn a feed of bank transfers and an account register into
behavioural features, investigative reports, balanced training sets, model
comparisons, anomaly scores and score explanations, as Spark DataFrame jobs.
"""
