"""Incremental pipeline: bronze intake, silver refinement, gold refresh."""
