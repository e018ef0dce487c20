"""Jobs: operators wired together over the raw extracts of one base folder."""
