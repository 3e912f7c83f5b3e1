"""Operators: the table-level builds, audits and checks, as DataFrame functions."""
