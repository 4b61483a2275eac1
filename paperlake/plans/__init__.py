"""Pipelines that run several layers in order."""
