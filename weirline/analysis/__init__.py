"""Analyses of clean records: sampling points, samples, time series and detection limits."""
