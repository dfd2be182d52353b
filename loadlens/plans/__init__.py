"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

They only compose sources, operators, models and jobs. Each starts from the input tables, so it can run
independently; queries that write tables use a scratch warehouse unless one is provided.
"""
