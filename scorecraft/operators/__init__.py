"""DataFrame operators of the credit-risk workflow.

Each takes DataFrames (and column names or small model objects) and returns a
DataFrame. Modules: sample, prepare, quantiles, woe, binning, scorecard, linear,
grades, metrics, stability, calibration, scored, policy, scoring, text, sampling,
trees.
"""
