"""Native Spark column expressions for the feed's row-level logic."""
