"""Score the relevance of each tweet or page to its collection's event, without manually labeled data."""
