"""Output storage: data lake directories, catalog tables, keyed tables and staging directories."""
