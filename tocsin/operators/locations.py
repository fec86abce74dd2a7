"""IP geolocation to "country,region,city", available as a join or a SQL function."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    expr,
    lag,
    lit,
    sequence,
    shiftright,
    when,
)

from tocsin.functions.addresses import ipv4_to_long, ipv4_to_long_sql
from tocsin.functions.sqltext import quoted
from tocsin.operators.joins import (
    fits_broadcast,
    join_lookup,
    get_stream_salt_count,
    estimate_size_bytes,
)
from tocsin.storage import materialize

# Addresses that differ only in their last 12 bits share a block.
_BLOCK_BITS = 12
_LAST_ADDRESS = 2**32 - 1


class IpLocations:
    """A validated lookup table of IP ranges: `lo`, `hi`, `country`, `region` and `city`.

    Each range is exploded into one row per block it overlaps, which turns the range lookup into
    an equi-join with few candidates and adds at most 2^20 rows.

    Raises:
        ValueError: if ranges are invalid or overlap. Overlaps would duplicate rows in the join.
    """

    def __init__(self, ranges: DataFrame) -> None:
        location_parts = (
            coalesce(name, lit("")) for name in ("country", "region", "city")
        )
        blocks = when(
            expr(f"0 <= lo AND lo <= hi AND hi <= {_LAST_ADDRESS}"),
            sequence(shiftright("lo", _BLOCK_BITS), shiftright("hi", _BLOCK_BITS)),
        )
        self._listed = ranges.select(
            col("lo").alias("_lo"),
            col("hi").alias("_hi"),
            concat_ws(",", *location_parts).alias("_location"),
            explode_outer(blocks).alias("_block"),
        )
        # Overlapping ranges share a block, so it is enough to compare adjacent ranges per block.
        previous_hi = lag("_hi").over(Window.partitionBy("_block").orderBy("_lo"))
        invalid_count, first_overlap, self._bytes = (
            self._listed.withColumn(
                "_overlap", when(previous_hi >= col("_lo"), col("_lo"))
            )
            .agg(
                expr("count_if(_block IS NULL)"),
                F.min("_overlap"),
                estimate_size_bytes(self._listed),
            )
            .first()
        )
        if invalid_count:
            raise ValueError(
                f"{invalid_count} address ranges are reversed, incomplete or beyond IPv4"
            )
        if first_overlap is not None:
            raise ValueError(f"address ranges overlap, first at {first_overlap}")

    def locate(
        self, df: DataFrame, ip_col: str = "ip", output_col: str = "location"
    ) -> DataFrame:
        """Add the location to a batch or streaming DataFrame; null for invalid or unmatched IPs."""
        with_blocks = df.withColumn("_address", ipv4_to_long(ip_col)).withColumn(
            "_block", shiftright("_address", _BLOCK_BITS)
        )
        in_range = expr("_lo <= _address AND _address <= _hi")
        joined = join_lookup(
            with_blocks, self._listed, ["_block"], "left", in_range, self._bytes
        )
        return joined.select(
            *map(quoted, df.columns), col("_location").alias(output_col)
        )

    def register(self, name: str = "ip2location") -> bool:
        """Register the lookup as a SQL function in the ranges' session, for batch and streaming.

        As a SQL UDF, each call is planned as a join and no rows are serialized to Python. The
        ranges are grouped by block once, at registration. If they are too large to broadcast,
        each block is replicated and lookups are salted to spread hot addresses across replicas.

        Returns False without making changes if a function with that name already exists.
        """
        spark = self._listed.sparkSession
        if spark.catalog.functionExists(name):
            return False
        view_name = f"tocsin_ranges_{uuid.uuid4().hex}"
        can_broadcast = fits_broadcast(spark, self._bytes)
        salt_count = 1 if can_broadcast else get_stream_salt_count(spark)
        ranges_by_block = (
            self._listed.groupBy("_block")
            .agg(expr("collect_list((_lo, _hi, _location)) AS _spans"))
            .withColumn("_copy", explode(lit(list(range(salt_count)))))
            .selectExpr(f"_block * {salt_count} + _copy AS _list", "_spans")
        )
        materialized = materialize(ranges_by_block, "address-blocks")
        materialized.hint(
            "broadcast" if can_broadcast else "shuffle_hash"
        ).createTempView(view_name)
        block_sql = f"shiftright(address, {_BLOCK_BITS})"
        join_key_sql = (
            block_sql
            if can_broadcast
            else f"{block_sql} * {salt_count} + spark_partition_id() % {salt_count}"
        )
        spark.sql(f"""
            CREATE TEMPORARY FUNCTION {view_name}_in(wanted BIGINT)
            RETURN (SELECT _spans FROM {view_name} WHERE _list = wanted)
        """)
        spark.sql(f"""
            CREATE TEMPORARY FUNCTION {view_name}_at(address BIGINT) RETURNS STRING
            RETURN get(filter({view_name}_in({join_key_sql}),
                              span -> span._lo <= address AND address <= span._hi), 0)._location
        """)
        spark.sql(f"""
            CREATE TEMPORARY FUNCTION {quoted(name)}(ip STRING) RETURNS STRING
            RETURN {view_name}_at({ipv4_to_long_sql("ip")})
        """)
        return True
