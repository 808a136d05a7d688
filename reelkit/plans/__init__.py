"""Jobs composed from the operators: the film cleaning and reconciliation plans."""
