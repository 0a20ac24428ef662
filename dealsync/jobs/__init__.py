"""Batch jobs that validate their parameters, run the plans and persist the results."""
