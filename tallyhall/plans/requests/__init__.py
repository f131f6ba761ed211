"""Batch jobs that process feeds of user commands and button presses."""
