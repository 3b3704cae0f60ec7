"""Bike-share pipelines: trip loads and backfills, and reports on stations, bikes and riders."""
