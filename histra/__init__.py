"""histra: person-level event-history analytics on Spark.

The package grooms raw conviction-history extracts, orders each person's
records, rolls them up at several grain levels with explicit null rules,
types people into before/after cohorts around a cut-off date, profiles
missing data and set overlaps, and fits generalized linear models. Every job
is a DataFrame plan; only bounded summaries (coefficient vectors, p x p
matrices, per-partition offsets) ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
