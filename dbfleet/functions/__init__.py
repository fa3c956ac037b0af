"""Shared column expressions and rule constants."""
