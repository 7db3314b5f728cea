"""Jobs that compute filter facet values and counts."""
