"""Restartable batch jobs, run by a scheduler, that read from input paths and write tables."""
