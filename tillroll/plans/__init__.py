"""Batch jobs, one package per domain. Each `queries` module runs its jobs against a directory of input tables."""
