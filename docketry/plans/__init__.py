"""Restartable batch jobs that chain operators and publish their results."""
