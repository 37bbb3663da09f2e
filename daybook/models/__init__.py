"""Demand modelling tasks, configured through `model_kwargs`.

Each model is fitted from Spark aggregates, so a SKU's raw rows are never collected on one node.
"""
