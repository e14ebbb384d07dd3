"""Trends by language and creation year.

A *cohort* is the set of repositories with the same language and creation year. Star counts are
snapshots taken at collection time, so trends compare cohorts, not the stars earned in each year.
"""
