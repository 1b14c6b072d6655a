"""Reporting tables for the analysts' charts, by victim, offence, time and location.

Every report takes raw report rows, deduplicates incidents and applies the analysis cleaning rules.
"""
