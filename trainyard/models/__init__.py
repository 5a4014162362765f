"""Trainable components, implemented as ``pyspark.ml`` estimators and models."""
