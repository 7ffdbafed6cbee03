"""starmart: a Spark-native builder for a retailer's sales star schema.

Three differently shaped sales feeds (direct sales keyed by customer id, a flat
reseller feed and a nested reseller feed) plus master data become one star
schema: a sales fact and six dimensions.  The package is organised as

- ``functions``: Column expressions (hash keys, date keys, money rounding).
- ``sources``:   validated source reads and a versioned table store whose
                 writes become visible atomically.
- ``operators``: reusable DataFrame operators (lookups, upserts, watermarks,
                 de-duplication, contracts, data-quality checks, sampling,
                 connected components).
- ``plans``:     the mart itself (raw, staging, core layers and the load that
                 ties them together) and reports over the finished star.
- ``streaming``: Structured Streaming versions of the sales loads.
- ``jobs``:      one function per job, taking a session and a source folder.
"""

__version__ = "0.1.0"
