"""Relational operators over visit actions and ad clicks, as DataFrame functions."""
