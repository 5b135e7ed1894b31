"""Reports on the stored market data: data quality, prices, turnover and dividend income."""
