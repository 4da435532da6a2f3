"""Batch jobs that chain operators, write tables and report run results."""
