"""Billing rules implemented as DataFrame transformations.

Every operator treats `period_end` as a regular column, so the same plan handles one month or many.
"""
