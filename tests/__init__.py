"""Tests for the splicemill library."""
