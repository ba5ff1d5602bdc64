"""fulgur: lightning-risk analytics and alerting for protected sites on Spark.

The package turns a feed of lightning strikes near airports into cleaned strike
tables, per-strike temporal and spatial features, horizon models and their
scores, alert intervals under a fixed and a score-driven rule, and the
scorecards that compare those rules. Every job is a lazy Spark plan.
"""

__all__ = ["session", "schema"]
