"""Selection of MinHash LSH parameters: the number of bands and rows per band."""

import math
import random
from typing import NamedTuple, Self


class LshBanding(NamedTuple):
    """LSH parameters. Two sets collide if all ``rows`` MinHash values match in at least one of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding that achieves ``recall`` at the given Jaccard ``similarity``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_probability(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity:.3f}"
        )

    def collision_probability(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def multipliers(self, seed: int = 0) -> list[list[int]]:
        """Generate an odd 32-bit multiplier per band and row. Each one permutes the hash values modulo 2^32."""
        rng = random.Random(seed)
        return [
            [rng.getrandbits(32) | 1 for _ in range(self.rows)]
            for _ in range(self.bands)
        ]
