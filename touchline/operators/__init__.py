"""Reusable DataFrame transformations that neither read sources nor persist tables."""
