"""Sources: the landed topics, collector requests, change feed and shop tables."""
