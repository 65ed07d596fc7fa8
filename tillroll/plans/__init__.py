"""Runnable jobs: each reads the tables of a data folder and returns the
result of one question, so it can be scheduled, timed or exported as is."""
