"""Tests for the gridmart library."""
