"""Distributed writers: tables, manifests, ID lists and CSV reports."""
