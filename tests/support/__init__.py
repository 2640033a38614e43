"""Shared test utilities: synthetic input rows, pure-Python reference implementations, and result comparison helpers."""
