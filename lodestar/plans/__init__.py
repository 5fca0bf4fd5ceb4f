"""The order-line preset: the feed's rules, the star schema and its load plans."""
