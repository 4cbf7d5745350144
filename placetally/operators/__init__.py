"""DataFrame operators that keep task sizes bounded, even on heavily skewed data."""
