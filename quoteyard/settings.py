"""Parameters for the named queries. Operators and jobs take their parameters as arguments."""

from datetime import datetime

from quoteyard.feed.requests import Endpoints

# Named queries must be reproducible, so they use a fixed timestamp instead of the current time.
AS_OF = datetime(2024, 8, 1)

ENDPOINTS = Endpoints(
    feed="https://feed.example/{path}.json",
    dividend_page="https://quotes.example/quote/{secid}/dividends/",
)
