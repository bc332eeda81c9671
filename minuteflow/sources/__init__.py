"""Readers of the raw inputs: vendor bar lines and files, ticker lists, holidays."""
