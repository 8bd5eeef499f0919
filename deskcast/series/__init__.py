"""Demand time series: loading, descriptive statistics, ARIMA models, diagnostics and backtests.

Every operator takes a long-format table of points (key columns, a date or timestamp ``ts`` that is
unique per series, and a value ``y``) and processes all series in one job. Points are assumed to be
evenly spaced.
"""
