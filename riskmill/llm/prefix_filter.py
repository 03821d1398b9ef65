"""Prefix filtering for large candidate groups that share boilerplate (Bayardo et al., 2007).

Each group's shingles are sorted by ascending frequency. Two sets with 80% similarity must share a
shingle in the first 20% of both, so no similar pair is lost. Boilerplate sorts last, so texts with
little else in common share no prefix shingles and are separated in linear time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.functions.sql import aggregate, with_columns, over, project
from riskmill.llm.arrays import from_binary
from riskmill.llm.frames import stored
from riskmill.workers import Batches, map_batches


def group_by_rare_shingles(members: DataFrame, similarity_percent: int) -> DataFrame:
    """Split candidate groups so that any two similar members still share at least one subgroup.

    ``members`` has ``grp`` (the candidate group), ``node`` and ``shingles``. The result has
    ``node`` and ``grp`` (the subgroup).
    """
    exploded = stored(
        map_batches(members, _explode_shingles, "node long, size long, shingle long")
    )
    frequencies = aggregate(exploded, "shingle", frequency="count(1)")
    shared_shingles = exploded.join(
        stored(frequencies.filter("frequency > 1")), "shingle"
    )
    # Rank by descending frequency so that dropping unique shingles does not change the ranks.
    rank_expr = f"row_number() {over(['node'], 'frequency DESC, shingle')}"
    prefixes = with_columns(shared_shingles, place=rank_expr).filter(
        f"100L * place >= {similarity_percent} * size"
    )
    return project(prefixes, "node", grp="shingle")


def _explode_shingles(batches: Batches) -> Batches:
    for batch in batches:
        shingles, offsets = from_binary(batch["shingles"], np.int64)
        sizes = np.diff(offsets)
        node_ids, group_ids = (
            np.repeat(batch[name].to_numpy(), sizes) for name in ("node", "grp")
        )
        # XOR with the group id so that shingle frequencies are counted per group.
        columns = {
            "node": node_ids,
            "size": np.repeat(sizes, sizes),
            "shingle": shingles ^ group_ids,
        }
        yield pa.record_batch(columns)
