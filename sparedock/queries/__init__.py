"""Predefined queries over a dataset folder; see ``sources.dataset``. Each takes a SparkSession and the folder.

Queries that modify tables write to a new target in the scratch folder, initialised from the dataset's
stored release. The dataset itself is never modified.
"""
