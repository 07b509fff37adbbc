"""riskgraph: fraud and risk analytics on large borrower-contact graphs, on Spark.

The library turns raw borrower and contact-link tables into graph measures
(weakly connected components, PageRank, degrees), merges them with borrower
attributes, trains and evaluates a random-forest fraud model, and profiles the
graph with size, histogram and density tables.  Every function maps
DataFrames to DataFrames; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
