"""Readers: raw tables and files turned into canonical DataFrames."""
