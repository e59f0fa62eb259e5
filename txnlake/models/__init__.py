"""Models derived from the feed: enriched rows, staging and facts, the lean cleaning pipeline and status history."""
