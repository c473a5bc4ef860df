"""Jobs: each reads the network's tables under a root folder and runs one analysis.

A job is a function ``job(spark, root) -> DataFrame``; ``root`` holds one
``<table>.parquet`` per table.  Jobs only wire sources to operators, so every
operator stays usable on any DataFrame of the right shape.
"""
