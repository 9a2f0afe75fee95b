"""Runnable jobs: each reads the named tables of a data folder and returns
its result as a DataFrame; jobs with a sink also write it when given an
output path."""
