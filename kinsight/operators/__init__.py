"""The data products, as functions of DataFrames."""
