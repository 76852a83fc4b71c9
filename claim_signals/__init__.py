"""Screening healthcare claims spending for unusual patterns on Spark.

Operators are composable DataFrame functions: benchmarks, rule screens, an
isolation-forest model, exploratory studies and investigation queries. Their
flags are leads for human review, not findings of wrongdoing.
"""
