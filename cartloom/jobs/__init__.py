"""Batch jobs that read source tables or upstream outputs and write results to a workspace."""
