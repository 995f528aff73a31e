"""Incremental jobs over arriving files, built on Structured Streaming.

Every job keeps its progress in a checkpoint folder and writes each micro-batch to a folder
named by its batch id, replacing it on a retry. A restart therefore resumes after the last
committed batch, and a re-run batch rewrites the same output instead of adding a second copy.
"""
