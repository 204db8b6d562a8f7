"""Core trip and weather transformations shared by all jobs, models and reports."""
