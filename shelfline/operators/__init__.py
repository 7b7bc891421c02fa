"""Relational operators of the pipeline: each is a lazy DataFrame transform."""
