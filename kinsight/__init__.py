"""kinsight: household identity, audience and attribution jobs on Spark.

See README.md for the data products and kinsight.queries for every named query.
"""
