"""Distributed operators over DataFrames: graph measures, ranking, sampling,
validation and link profiles."""
