"""Tests for the shoptrail library."""
