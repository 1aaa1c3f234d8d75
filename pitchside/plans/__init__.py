"""Analyses: each is a function of input DataFrames, plus a job over a table folder."""
