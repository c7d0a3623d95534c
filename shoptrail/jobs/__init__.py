"""Schedulable batch jobs that read and write persisted tables."""
