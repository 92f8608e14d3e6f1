"""Readers and writers: table folders, header CSV files and message transports."""
