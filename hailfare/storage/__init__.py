"""Storage layer: warehouse tables, relational databases and scratch folders."""
