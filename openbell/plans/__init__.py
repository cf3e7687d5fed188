"""DataFrame transformations that build the study's datasets."""
