"""Tests for the corpus operators. All texts, pages and chat turns are synthetic."""
