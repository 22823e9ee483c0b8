"""Pipelines that span multiple warehouse layers."""
