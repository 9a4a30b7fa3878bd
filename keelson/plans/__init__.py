"""The pipeline specification, its stages and the named queries."""
