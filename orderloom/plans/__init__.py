"""Batch jobs that combine operators to keep a table or topic up to date."""
