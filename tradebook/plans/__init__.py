"""Runnable jobs: each reads the book's tables from a data folder, composes
operators and returns (and, where the job says so, writes) its result.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults a daily run uses.
"""
