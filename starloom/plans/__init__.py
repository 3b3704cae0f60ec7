"""Query plan inspection and size estimates for DataFrames."""
