"""Jobs that derive state tables, validity periods and change feeds from daily snapshots."""
