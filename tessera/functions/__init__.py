"""Reusable column expressions that stay inside generated JVM code."""
