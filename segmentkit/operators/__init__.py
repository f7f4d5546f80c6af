"""DataFrame operators for wide tables. They take column names and assume no particular schema."""
