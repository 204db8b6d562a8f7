"""Reports on the multi-city weather feed."""
