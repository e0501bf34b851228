"""Analytical queries on the warehouse: reports, dashboard datasets and market analyses."""
