"""Statistical models fitted with Spark aggregations.

Only fixed-size summaries, such as moments and cluster means, are collected to the driver. No model
samples its input, so results do not depend on how the rows are partitioned.
"""
