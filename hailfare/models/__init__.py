"""Derived warehouse tables: weather-enriched trips and their summaries."""
