"""Data quality checks that catch invoice errors in exports, reference tables, monthly detail and historical sheets."""
