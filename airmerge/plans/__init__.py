"""Jobs: end-to-end pipelines from a directory of raw tables to a result.

A job is a function ``(spark, data_dir, ...) -> DataFrame``, composed of DataFrame transformations
that can also be used independently. Where a job has a plain SQL equivalent, the query is stored
alongside it in a ``.sql`` file of the same name; see ``statements``.
"""
