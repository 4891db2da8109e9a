"""Replace PII with surrogate values, using only built-in DataFrame functions."""
