"""The exchange's paginated JSON feed: requests, responses, pagination and row extraction."""
