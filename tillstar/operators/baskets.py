"""Baskets of items, stored as one row per member so that no basket has to fit in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.sources.scratch import ScratchDir

SMALL_BASKET_THRESHOLD = 32


class Baskets:
    """The distinct (``basket``, ``item``) rows of a table, split by basket size.

    An item in a small basket has fewer than ``small_basket`` partners, so generating pairs takes
    linear time. For large baskets it would be quadratic, so operators use other exact algorithms
    on ``large``. That DataFrame has an extra ``size`` column, and is None if no basket is large.
    """

    def __init__(self, rows: DataFrame, small_basket: int = SMALL_BASKET_THRESHOLD):
        self.small_basket = small_basket
        self.scratch = ScratchDir(rows.sparkSession, "baskets")
        self.members = self.scratch.keep(rows.select("basket", "item").distinct())
        self.sizes = self.scratch.keep(
            self.members.groupBy("basket").agg(F.count("*").alias("size"))
        )
        self.small, self.large = self.members, None

        large_sizes = self.sizes.where(F.col("size") > small_basket)
        if not large_sizes.isEmpty():
            large_sizes = self.scratch.keep(large_sizes)
            self.small = skew_join(self.members, large_sizes, ["basket"], "left_anti")
            self.large = self.scratch.keep(
                skew_join(self.members, large_sizes, ["basket"])
            )

    def baskets_per_item(self) -> DataFrame:
        """Count the baskets containing each item. Returns ``item`` and ``baskets``."""
        return self.members.groupBy("item").agg(F.count("*").alias("baskets"))

    def pairs(self, members: DataFrame, keys: list[str]) -> DataFrame:
        """Self-join on ``keys``, adding the matched item as ``partner``. Includes self-pairs."""
        partners = members.selectExpr(*keys, "item AS partner")
        if "size" not in members.columns:
            return members.join(partners, keys)
        return self.join_in_blocks(partners, "partner", members, keys)

    def join_in_blocks(
        self, left: DataFrame, salt_column: str, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Run a salted many-to-many join that spreads each hot key across tasks.

        Each key's ``left`` rows are hashed on ``salt_column`` into blocks that average at most
        ``small_basket`` rows. Its ``right`` rows are replicated to each of those blocks.
        """
        num_blocks = F.ceil(F.count("*") / self.small_basket).alias("blocks")
        hot_keys = self.scratch.keep(
            left.groupBy(keys).agg(num_blocks).where("blocks > 1")
        )

        def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
            with_block_counts = skew_join(rows, hot_keys, keys, "left").fillna(
                1, ["blocks"]
            )
            return with_block_counts.withColumn("block", F.expr(salt_expr)).drop(
                "blocks"
            )

        left = add_salt(left, f"pmod(xxhash64({salt_column}), blocks)")
        right = add_salt(right, "explode(sequence(0, blocks - 1))")
        # The join's input is far smaller than its output. An explicit partition count stops a
        # broadcast join or partition coalescing from collapsing the blocks into a few tasks.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left, right = (
            df.repartition(num_partitions, *keys, "block") for df in (left, right)
        )
        return left.join(right, [*keys, "block"]).drop("block")
