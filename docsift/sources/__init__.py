"""Readers for the manual folder, scraped text files and PDF bytes."""
