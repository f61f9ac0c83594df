"""Functions from DataFrames to DataFrames, which hold the market logic.

They touch no store. Some keep an intermediate result in shared scratch space, and so start work
when they are called.
"""
