"""Streaming jobs that incrementally update stored tables as exports, charges, prices and corrections arrive."""
