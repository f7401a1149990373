"""Composed jobs: the star schema build, the nightly run and one job per query."""
