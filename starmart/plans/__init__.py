"""Logical plans of the warehouse: star schema, marts, reports, checks and jobs."""
