"""Shared utilities for sessions, file access, intermediate tables, size checks and skew-resistant ranking."""
