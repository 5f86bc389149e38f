"""Jobs that train, compare, evaluate and apply models."""
