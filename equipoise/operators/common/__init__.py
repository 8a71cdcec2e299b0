"""Shared ranking, join, sequence and graph operators that avoid skew from hot keys."""
