"""Network measurements: raw JSON reports loaded into a star schema with country statistics."""
