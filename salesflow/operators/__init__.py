"""Reusable DataFrame operators the named jobs are built from."""
