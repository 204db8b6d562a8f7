"""End-to-end pipelines that run jobs and models in dependency order."""
