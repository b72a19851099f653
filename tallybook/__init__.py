"""Invoicing, revenue reporting and receivables reconciliation on Apache Spark."""

__version__ = "0.1.0"
