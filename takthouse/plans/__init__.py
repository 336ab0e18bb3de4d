"""Warehouse business rules as lazy DataFrame plans, shared by batch loads, streaming jobs and reports."""
