"""Native Column expressions: URLs, locale numbers, dates, text, labels and titles."""
