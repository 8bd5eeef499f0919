"""Capacity planning: derive daily workload and reviewer headcount from each desk's monthly plan.

Raw facts are first aggregated to one row per desk and day. All windows and joins run at that
grain, so their size per desk is bounded by the number of days regardless of raw data volume.
"""
