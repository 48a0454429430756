"""Tests for the trailmart library."""
