"""Web server logs: schema-on-read parsing of raw lines, and request reports."""
