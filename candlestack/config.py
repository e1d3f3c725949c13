"""Constants of the candle and session model.

The defaults describe hourly candles rolled into 24-hour trading sessions that start at
11:00 Moscow time (08:00 UTC), with trailing statistics over 5, 7, 14 and 30 sessions.
Every operator takes them as parameters, so other markets can use other values.
"""

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Candle interval of the stored series and the longest page a single request returns.
INTERVAL = "1h"
PAGE_CANDLES = 1000

# Sessions: 24 hours from 08:00 UTC, which is 11:00 in Moscow (UTC+3 since October 2014).
SESSION_START_HOUR_UTC = 8
LOCAL_ZONE = "Europe/Moscow"
LOCAL_SESSION_START_HOUR = 11

# Trailing statistics: window lengths in sessions, the two metrics with their column prefixes,
# and the statistics with their quantile (None for the mean), in output column order.
WINDOWS = (5, 7, 14, 30)
METRICS = (("vol", "volatility"), ("ran", "range"))
STATISTICS = (
    ("ma", None),
    ("median", 0.5),
    ("p10", 0.1),
    ("p25", 0.25),
    ("p75", 0.75),
    ("p90", 0.9),
)

# Days of candles the refresh reads in its 40-day context mode, and the live window.
LOOKBACK_DAYS = 40

# History endpoint: default and allowed number of sessions.
DEFAULT_DAYS = 30
MIN_DAYS = 1
MAX_DAYS = 365

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
