"""Readers for the airline extracts and writers for the reports."""
