"""Readers and writers for the workload's file formats."""
