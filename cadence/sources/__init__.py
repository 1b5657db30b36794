"""Sources: typed readers for login tables, raw order logs and price ticks."""
