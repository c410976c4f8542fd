"""Spatial analysis of crashes by intersection, street, grid cell and zone."""
