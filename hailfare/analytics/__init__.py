"""Reports on durations, tips, demand, routes and revenue, with and without weather."""
