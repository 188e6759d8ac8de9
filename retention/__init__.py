"""retention: customer-retention analytics as Spark jobs.

Subscription tables (members, payments, daily listening, churn labels), a randomized
retention-offer experiment and exported model scores go in; leakage-safe features,
censored survival labels, splits, fitted churn / survival / uplift models, ranking,
calibration, censored-survival and uplift metrics, and budgeted campaign comparisons
come out -- all as DataFrame plans that Catalyst optimises and any cluster can run.
"""

__all__ = ["session"]
