"""Tests for the corpus operators. All texts, labels and addresses they generate are synthetic."""
