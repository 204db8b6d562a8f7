"""Batch jobs that clean deliveries and load them into the warehouse."""
