"""Reusable DataFrame transformations, from event cleaning to model evaluation."""
