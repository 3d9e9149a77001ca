"""Deterministic pseudo-random values.

Each value is a hash of a seed, a row ID and the name of the draw. Unlike `rand`, it is stable
across repartitioning and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_BERNOULLI_RESOLUTION = 1_000_000_000


@dataclass(frozen=True)
class RandomDraws:
    """Independent random draws, one per name and row. `identity` names the row ID column."""

    seed: int
    identity: str

    def bits(self, name: str) -> Column:
        """Return a uniform 64-bit integer."""
        return F.xxhash64(F.lit(f"{self.seed}/{name}"), self.identity)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a uniform integer from `low` to `high`, inclusive."""
        return F.pmod(self.bits(name), F.lit(high - low + 1)) + low

    def coin(self, name: str, probability: float) -> Column:
        """Return a Bernoulli sample that is true with the given probability."""
        return self.integer(name, 1, _BERNOULLI_RESOLUTION) <= round(
            probability * _BERNOULLI_RESOLUTION
        )

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Return one of the options, sampled uniformly."""
        return F.get(
            F.lit(list(options)), self.integer(name, 0, len(options) - 1).cast("int")
        )

    def uuid(self, name: str) -> Column:
        """Return a lowercase version 4 UUID."""
        digest = F.md5(F.concat_ws("/", F.lit(f"{self.seed}/{name}"), self.identity))
        template = self.choice(
            name, [f"$1-$2-4$3-{variant}$4-$5" for variant in "89ab"]
        )
        return F.regexp_replace(
            digest, F.lit("(.{8})(.{4}).(.{3}).(.{3})(.{12})"), template
        )
