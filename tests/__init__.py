"""Tests for the reelmart library."""
