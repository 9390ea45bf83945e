"""Multi-step jobs that chain operators, storage and the catalog."""
