"""Reusable distributed plans built from DataFrame operations."""
