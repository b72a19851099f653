"""Readers for the books and delivered files, and storage for job outputs."""
