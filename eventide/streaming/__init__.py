"""Structured Streaming sources, runners and stream forms of the operators."""
