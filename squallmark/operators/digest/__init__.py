"""Operators that build each client's morning digest from raw channel feeds and audit the process."""
