"""Incremental loads: each run ingests the files that have arrived since the previous run."""
