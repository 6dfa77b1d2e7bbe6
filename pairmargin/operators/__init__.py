"""DataFrame transformations for preparation, scoring, matching and evaluation."""
