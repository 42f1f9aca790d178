"""Readers for landing files and raw archives, and table storage on a shared file system."""
