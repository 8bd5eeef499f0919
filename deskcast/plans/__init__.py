"""Scheduled jobs that read source data, transform it and publish the results."""
