"""Logical plans of the build: pure DataFrame -> DataFrame functions."""
