"""DataFrame-to-DataFrame operators: validation, normalization, history and matching."""
