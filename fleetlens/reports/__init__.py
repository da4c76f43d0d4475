"""Reporting tables for charts, dashboards and audits."""
