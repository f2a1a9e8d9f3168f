"""Composite plans: the dashboard queries and the warehouse loads."""
