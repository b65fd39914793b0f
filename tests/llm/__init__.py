"""Tests for the text operators. All texts, conversations and personal data are synthetic."""
