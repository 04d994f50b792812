"""The zone lookup seed: a quoted, headed CSV of 265 zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.schemas import ZONE_SCHEMA


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zones with declared types. Header names are replaced by the declared ones;
    'N/A' and 'Unknown' stay text; quoted commas, slashes and non-ASCII survive."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(ZONE_SCHEMA)
        .csv(path)
    )


def write_zone_csv(zones: DataFrame, path: str) -> None:
    """Write zones as one quoted CSV with the seed's header names."""
    (
        zones.select(
            zones.locationid.alias("LocationID"),
            zones.borough.alias("Borough"),
            zones.zone.alias("Zone"),
            zones.service_zone.alias("service_zone"),
        )
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
