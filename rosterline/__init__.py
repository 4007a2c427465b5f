"""Roster provisioning and reconciliation between a student information system
and a learning platform, as PySpark DataFrame jobs over every term at once."""
