"""Readers for the landing tables and writers for the stored layers."""
