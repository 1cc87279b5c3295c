"""Tests for the tablewatch library."""
