"""Column names and categorical values shared by all tables."""

SERIES_KEY = ["item_id", "store_id"]
SERIES_DAY_KEY = [*SERIES_KEY, "d"]
SERIES_DATE_KEY = [*SERIES_KEY, "date"]
PRICE_KEY = ["store_id", "item_id", "wm_yr_wk"]
ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]

PANEL_COLUMNS = [*ID_COLUMNS, "d", "sales", "date", "wm_yr_wk", "sell_price"]
HISTORY_FEATURES = ["lag_7", "lag_28", "rmean_7", "rmean_28"]
CYCLICAL_FEATURES = ["wday_sin", "wday_cos", "month_sin", "month_cos"]
FEATURE_TABLE_COLUMNS = [
    *PANEL_COLUMNS,
    *HISTORY_FEATURES,
    "price_rel_mean",
    "wday",
    "month",
    "year",
]
PROFILE_STATISTICS = [
    "avg_daily_sales",
    "sales_volatility",
    "zero_sales_pct",
    "avg_price",
]

# The forecaster's input features, in the order used by saved models.
MODEL_FEATURES = (
    "item_id",
    "store_id",
    "item_target_enc",
    "sell_price",
    *CYCLICAL_FEATURES,
    "year",
    *HISTORY_FEATURES,
    "price_rel_mean",
    "llm_archetype",
)

# The demand archetypes an LLM may assign, and the fallback for unlabelled items.
ARCHETYPES = (
    "High-Volume Staple",
    "Sporadic High-Ticket",
    "Highly Volatile",
    "Slow-Moving Inventory",
)
UNKNOWN = "Unknown"
