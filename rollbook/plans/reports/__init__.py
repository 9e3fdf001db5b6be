"""User-facing reports, run individually, in bulk or immediately after a load."""
