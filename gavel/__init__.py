"""Auction-market analytics on Spark: ingest polls, infer sales, model prices and find bargains."""

__version__ = "0.1.0"
