"""Spark jobs that turn health-plan companies' quarterly ledgers into claim-expense reports."""

__version__ = "0.2.0"
