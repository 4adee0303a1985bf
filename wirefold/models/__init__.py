"""Models that are fitted on stored traffic, saved, and applied to new traffic."""
