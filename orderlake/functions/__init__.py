"""Column expressions shared by the operators: JSON access, times and display text."""

from orderlake.functions import json, text, times

__all__ = ["json", "text", "times"]
