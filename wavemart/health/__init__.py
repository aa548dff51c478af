"""Definitions of the household health survey's questionnaire, labels, indicators and marts.

Column names and labels are in Portuguese to match the terms the survey's users know.
"""
