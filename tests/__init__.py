"""Test suite for cartcast."""
