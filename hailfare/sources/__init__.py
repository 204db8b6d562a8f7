"""Readers for trip deliveries and weather documents, each with an explicit schema."""
