"""Build requests from DataFrames of request parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.functions.urls import (
    fill_template,
    overlay_parameters,
    parameters,
    query_string,
)
from quoteyard.operators.grouping import union_by_name

PAGE_SIZE = 100

# URL path template for each feed. Placeholders are filled from the columns of a parameter row.
PATHS = {
    "securities": "securities",
    "securitytypes": "securitytypes",
    "securitygroups": "securitygroups",
    "engines": "engines",
    "markets": "engines/{engine}/markets",
    "boards": "engines/{engine}/markets/{market}/boards",
    "history": "history/engines/{engine}/markets/{market}/securities",
    "security_history": "history/engines/{engine}/markets/{market}/securities/{secid}",
}
ROOT_DICTIONARIES = ("securitytypes", "securitygroups", "engines")
DEFAULT_ENGINE = "stock"
DEFAULT_MARKET = "shares"


@dataclass(frozen=True)
class Endpoints:
    """URL templates with placeholders: ``{path}`` in ``feed``, ``{secid}`` in ``dividend_page``."""

    feed: str
    dividend_page: str

    def feed_url(self, name: str, **values: Column) -> Column:
        """Build the URL for ``PATHS[name]``, filling placeholders from ``values`` or row columns."""
        return fill_template(self.feed.replace("{path}", PATHS[name]), **values)

    def page_url(self) -> Column:
        """Build the dividend page URL from the row's ``secid``."""
        return fill_template(self.dividend_page, secid=F.lower("secid"))


def parse_market_from_url(url: Column) -> dict[str, Column]:
    """Extract ``engine`` and ``market`` from a history URL; both are null for any other URL."""
    pattern = PATHS["history"].format(engine="([^/]+)", market="([^/]+)")
    return {
        name: F.nullif(F.regexp_extract(url, pattern, group), F.lit(""))
        for group, name in enumerate(("engine", "market"), start=1)
    }


def build_probe_params(trade_date: Column, page_size: int = PAGE_SIZE) -> Column:
    """Build daily history parameters with ``limit=1``, which is enough to get the total row count."""
    return overlay_parameters(
        parameters(date=trade_date, limit=page_size), parameters(limit=1)
    )


def _build_requests(
    df: DataFrame, kind: str, url: Column, params: Column | None = None
) -> DataFrame:
    query = F.lit("") if params is None else query_string(params)
    return df.select(
        F.lit(kind).alias("kind"), url.alias("url"), query.alias("query_string")
    )


def build_initial_requests(
    endpoints: Endpoints,
    dictionaries_df: DataFrame,
    market_days_df: DataFrame,
    securities_df: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the deduplicated initial requests for all feeds as ``(kind, url, query_string)``.

    Engines and markets are read from ``dictionaries_df``, and history probes are built from
    ``market_days_df``. Each security in ``securities_df`` gets a history request from
    ``start_date`` to ``end_date`` and a dividend page request.
    """
    url = endpoints.feed_url
    entry_name = F.col("entry_name")
    single_row_df = dictionaries_df.sparkSession.range(1, numPartitions=1)
    engines_df = dictionaries_df.filter(F.col("block_name") == "engines")
    markets_df = dictionaries_df.filter(F.col("block_name") == "markets")
    default_market = {"engine": F.lit(DEFAULT_ENGINE), "market": F.lit(DEFAULT_MARKET)}
    probe_params = build_probe_params(F.col("trade_date"))
    date_params = parameters(start_date=start_date, end_date=end_date)
    request_dfs = [
        *[
            _build_requests(single_row_df, block, url(block))
            for block in ROOT_DICTIONARIES
        ],
        _build_requests(
            single_row_df,
            "securities",
            url("securities"),
            parameters(limit=PAGE_SIZE, start=0),
        ),
        _build_requests(engines_df, "markets", url("markets", engine=entry_name)),
        _build_requests(markets_df, "boards", url("boards", market=entry_name)),
        _build_requests(market_days_df, "history_probe", url("history"), probe_params),
        _build_requests(
            securities_df,
            "security_history",
            url("security_history", **default_market),
            date_params,
        ),
        _build_requests(securities_df, "dividend_page", endpoints.page_url()),
    ]
    return union_by_name(request_dfs).filter(F.col("url").isNotNull()).distinct()
