"""Batch jobs that combine sources and operators and write their results to a store."""
