"""DataFrame-to-DataFrame transformations that do not read input directories or publish output."""
