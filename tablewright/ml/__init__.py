"""Feature preparation, model selection, clustering and topic models on top of `pyspark.ml`.

Columns follow Spark's conventions: a model reads `features` and `label` and writes `prediction`.
"""
