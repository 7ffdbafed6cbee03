"""Raw layer: each source landed as delivered, with one load time.

Columns keep their names and values.  Two integer columns are narrowed
(``channels.channel_id`` and ``direct_sales.qty``); a value that does not fit
fails the load.  The nested feed's customer record is lifted into eight
columns and its two redundant date columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.relational import cast_columns, flatten_struct, stamp
from starmart.plans.schemas import RAW_NESTED_FEED
from starmart.sources.files import SOURCE_SCHEMAS, Sources

# Customer record field behind each lifted column of the nested feed.
NESTED_CUSTOMER_FIELDS = {
    "customer_first_name": "firstname",
    "customer_last_name": "lastname",
    "customer_email": "email",
    "customer_phone": "phone",
    "customer_address": "address",
    "customer_city": "city",
    "customer_country": "country",
    "customer_postal_code": "postal",
}

RAW_NAMES = {name: f"raw_{name}" for name in SOURCE_SCHEMAS}


def land_nested_feed(nested: DataFrame, loaded_at) -> DataFrame:
    """The nested reseller feed, flat: customer fields become columns."""
    flat = flatten_struct(nested, "customer", NESTED_CUSTOMER_FIELDS)
    return stamp(flat, loaded_at).select(*RAW_NESTED_FEED.fieldNames())


def land(name: str, df: DataFrame, loaded_at) -> DataFrame:
    """One source as its raw table."""
    if name == "reseller_nested_sales":
        return land_nested_feed(df, loaded_at)
    if name == "channels":
        df = cast_columns(df, {"channel_id": "int"})
    elif name == "direct_sales":
        df = cast_columns(df, {"qty": "int"})
    return stamp(df, loaded_at)


def land_all(sources: Sources, loaded_at) -> dict[str, DataFrame]:
    """Every source of a delivery as its raw table, keyed by source name."""
    return {name: land(name, sources[name], loaded_at) for name in SOURCE_SCHEMAS}
