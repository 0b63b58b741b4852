"""Coin constants the alert worker and the dashboard rely on."""

# The ten coins the producer polls and the alert worker watches, in its order.
WATCHED_COINS = (
    "bitcoin",
    "ethereum",
    "solana",
    "cardano",
    "ripple",
    "polkadot",
    "dogecoin",
    "chainlink",
    "tron",
    "avalanche-2",
)

# Coins whose prices are shown with four decimals; every other coin uses two.
FOUR_DECIMAL_COINS = (
    "dogecoin",
    "cardano",
    "ripple",
    "tron",
    "polkadot",
    "avalanche-2",
    "chainlink",
)

# The watchlist that holds exactly the watched coins.
DEFAULT_WATCHLIST_ID = 1

# Volatility threshold, in percent, that the alert worker passes to its rule.
WORKER_THRESHOLD = 0.02

# Volatility threshold of the rule when no threshold is given.
DEFAULT_THRESHOLD = 1.0

# Newest window age, in seconds, beyond which data counts as stale.
MAX_LAG_S = 300
