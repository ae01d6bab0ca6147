"""Intermediate stages of the main analyses, each exposed as a separate table over the full dataset.

Use these to trace an incorrect zone count, hot cell, verdict or pixel to the stage that introduced the error.
"""
