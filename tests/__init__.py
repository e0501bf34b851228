"""Test suite for dinescope."""
