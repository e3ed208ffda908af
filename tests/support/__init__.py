"""Test data builders and reference implementations of the jobs, used to verify Spark's results."""
