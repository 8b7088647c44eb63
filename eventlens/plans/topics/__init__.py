"""Message topic jobs: deduplicated ingestion and word counts."""
