"""Running word counts over free text."""
