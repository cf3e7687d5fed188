"""Incremental updates of the study's tables from calendar pages, price bars and prospectus texts."""
