"""scorecraft: credit-risk scorecard analytics as Spark DataFrame jobs.

From a raw loan export, or any table with a binary outcome, the library builds
leakage-free development samples split by vintage, bins features by weight of
evidence, fits and applies a logistic scorecard and a boosted-tree challenger,
measures discrimination, calibration and drift, assigns risk grades, explains
scores and evaluates approval cutoffs, profit and hard lending rules.

Every operator takes DataFrames and returns a DataFrame, so the work stays in
Catalyst plans that scale from a laptop to a cluster.
"""

__version__ = "0.1.0"
