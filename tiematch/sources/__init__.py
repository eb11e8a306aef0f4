"""Readers and writers for every input layout: list files, instance files, nested lists, scores, claims, generated markets."""
