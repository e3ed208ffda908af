"""Readers and writers for input tables, mailed workbooks, office files, the store and the upload CSV."""
