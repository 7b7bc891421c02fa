"""Readers and writers for the pipeline's inputs and stored layers."""
