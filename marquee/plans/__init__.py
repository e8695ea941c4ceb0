"""Batch jobs that update a warehouse or export files from it.

Each job takes a `Warehouse` and modifies it in place. Its `preview_` counterpart is a dry run: it
takes a session and a directory of tables, runs the job on a private copy and returns the result,
leaving the directory unchanged.
"""
