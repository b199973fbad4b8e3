"""Column-level functions: hashes, dates and text normalisation."""

from layerline.functions.hashing import NULL_SENTINEL, data_hash, surrogate_key
from layerline.functions.dates import to_load_date, utc_day, utc_month

__all__ = ["NULL_SENTINEL", "data_hash", "surrogate_key", "to_load_date", "utc_day", "utc_month"]
