"""Readers for raw inputs and writers for the produced datasets."""
