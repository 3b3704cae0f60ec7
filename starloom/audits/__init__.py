"""Source table audits that run before modelling: data quality checks, key reports and profiling."""
