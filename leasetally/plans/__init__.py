"""The monthly pipeline: applies the operators to the input tables and persists the results in stages."""
