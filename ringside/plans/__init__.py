"""Composed jobs: operators wired together over the raw tables of a data folder."""
