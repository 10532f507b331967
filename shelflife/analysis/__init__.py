"""Descriptive reports: data quality, user activity, demand, and outcomes after first-party entry."""
