"""Dividends scraped from HTML pages: page statuses, payments and the page archive."""
