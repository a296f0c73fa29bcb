"""Readers for source tables and writers for output tables, profiles and models."""
