"""Jobs that load, export, profile, clean and sample the tables."""
