"""Batch jobs, one function per result.  Each takes DataFrames and returns one."""
