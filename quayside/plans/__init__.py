"""Warehouse layout, silver and gold models, and the jobs that load them."""
