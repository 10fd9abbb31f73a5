"""Data sources and storage: landing directories, stored tables and scratch space."""
