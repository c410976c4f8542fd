"""Reports on crash trends, contributing factors and casualties."""
