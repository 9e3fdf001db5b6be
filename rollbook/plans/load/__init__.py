"""Jobs that create, load and update the warehouse."""
