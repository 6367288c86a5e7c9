"""Fitted transforms and estimators.  Fitting is one or a few Spark aggregates; only the
model-sized parameters (per column, class or component) reach the driver."""
