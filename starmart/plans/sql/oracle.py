"""Run the mart's SQL statements in DuckDB over a folder of source tables."""

from __future__ import annotations

from starmart.sources.files import ARRIVAL_LOGS, SOURCE_SCHEMAS


def duckdb_connection(source_dir: str, tables=(*SOURCE_SCHEMAS, *ARRIVAL_LOGS.values(), "product_prices", "reseller_listings")):
    """A DuckDB connection with one view per source table of ``source_dir``."""
    import duckdb

    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con
