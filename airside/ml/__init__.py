"""Feature tables, models, model selection and the three-stage forecast."""
