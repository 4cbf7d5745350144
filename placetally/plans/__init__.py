"""Batch logic: functions that transform DataFrames and write output."""
