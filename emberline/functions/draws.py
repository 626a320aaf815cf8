"""Deterministic random values derived by hashing a row's key, so they are stable across retries and repartitioning."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_UNIFORM_RESOLUTION = 2**40


@dataclass(frozen=True)
class KeyedRandom:
    """Generates random values for the rows identified by ``key``. Draws with different names are independent."""

    key: Column
    seed: int = 0

    def below(self, name: str, bound: int) -> Column:
        """Return an integer drawn uniformly from 0 to ``bound - 1``."""
        return pmod(xxhash64(lit(name), lit(self.seed), self.key), lit(bound))

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.below(name, _UNIFORM_RESOLUTION) < round(
            probability * _UNIFORM_RESOLUTION
        )

    def uniform(self, name: str, low: float, high: float) -> Column:
        """Return a value with at most two decimal places, drawn uniformly from ``low`` to ``high`` inclusive."""
        scaled_low = round(low * 100)
        scaled_high = round(high * 100)
        return (self.below(name, scaled_high - scaled_low + 1) + scaled_low) / 100.0
