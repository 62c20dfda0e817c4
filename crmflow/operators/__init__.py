"""Reusable DataFrame transformations used by the jobs in ``crmflow.plans``."""
