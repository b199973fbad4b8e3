"""layerline: incremental table loading and data quality on Spark.

The core is a hash-based incremental upsert: select source rows by date
interval, hash the business key and the tracked payload, insert unseen keys,
update rows whose payload hash changed and leave everything else alone.
Around it sit data checks, anomaly monitors, reshaping and calendar helpers,
file landing and Structured Streaming variants of the same load.
"""

from layerline.context import LoadSpec, RunContext

__all__ = ["LoadSpec", "RunContext"]
