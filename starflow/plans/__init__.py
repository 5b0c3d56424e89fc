"""Composed jobs: observations, the star build, analyses and reports."""
