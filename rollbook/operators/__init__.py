"""Reusable DataFrame transformations for the jobs. They take DataFrames and never reference storage paths."""
