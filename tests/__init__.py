"""Tests for the roadledger library."""
