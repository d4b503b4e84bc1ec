"""Lazy DataFrame transformations. They take no paths and perform no writes."""
