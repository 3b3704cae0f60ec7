"""Text analytics: word counts, part-of-speech tagging and noun counts."""
