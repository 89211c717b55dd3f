"""Estimators and models, implemented as `pyspark.ml` stages for use in a persistable `Pipeline`.

Feature vectors are `array<double>` columns, which both SQL expressions and Arrow can read directly.
"""
