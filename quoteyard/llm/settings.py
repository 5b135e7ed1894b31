"""Configuration for the named corpus queries and the corpus pipeline."""

from quoteyard.llm.url_filter import SiteRule

SITE_RULES = (
    SiteRule("org", "/", blocked=False),
    SiteRule("example.org", "/es/", blocked=True),
    SiteRule("example.org", "/en/1", blocked=True),
    SiteRule("com", "/fr/", blocked=False),
    SiteRule("com", "/de/", blocked=True),
)

# Weights are assigned to sources round-robin. The mix targets 1.5x the corpus size, with at most
# two epochs per source.
WEIGHT_CYCLE = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

PHRASES_PER_LANG = 2_000

EOS_TOKEN_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
STORE_TOKENIZER = "byte_bpe_50k.json"
