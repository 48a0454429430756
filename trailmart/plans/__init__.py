"""Query plan patterns shared across operators, designed to handle heavily skewed keys."""
