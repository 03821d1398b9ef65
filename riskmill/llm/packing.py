"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each round matches all unplaced pieces to gaps, the free space at the end of each open sequence:

1. Open new sequences, using a lower bound on how many the longer unplaced pieces need.
2. Range-sort pieces and gaps together by descending size, with gaps before pieces of equal size.
3. Scan that order as if each gap were pushed onto a stack and each piece popped the top one, which
   is the smallest free gap that fits it. The stack height is a prefix sum, and a piece's gap is the
   previous entry at the same height, so no task has to materialise the stack. Pieces competing for
   a gap are assigned by rank, and the rest fall through to the next gap.
4. Shrink the gaps that were used, and repeat with the unmatched pieces.

A gap n times the size of the longest unplaced piece accepts n pieces per round, so the number of
rounds grows with the logarithm of the sequence length rather than with the corpus size.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskmill.functions.sql import aggregate, with_columns, over, project
from riskmill.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    to_binary,
)
from riskmill.llm.frames import select_id_and_text, stored, with_prefix_sum
from riskmill.llm.tokenizing import Tokenizer
from riskmill.llm.words import slice_text_batches
from riskmill.sources.scratch import leaves_only_its_result
from riskmill.workers import Batches, map_batches

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
# Only pieces longer than this fraction of the longest piece open new sequences. Shorter ones may
# still fit into later gaps, and placing them early would waste pieces that are useful as filler.
_OPENING_SHARE = 1 / 3
_SWEEP_ORDER = "size DESC, is_gap DESC, tie, id"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and
    ``ids``, a binary array of ``id_type``. Null or empty text yields one piece containing only
    ``end_id``. Duplicate rows and rows with a null id are processed like any other. Other columns
    are ignored.
    """
    tokenizer.require_id(end_id)
    if tokenizer.size - 1 > np.iinfo(id_type).max:
        raise ValueError(
            f"{id_type} cannot hold the ids of a vocabulary of {tokenizer.size}"
        )
    tokenize_batches = partial(
        _tokenize_and_split, tokenizer, end_id, capacity, id_type
    )
    return map_batches(select_id_and_text(documents), tokenize_batches, _PIECES)


def _tokenize_and_split(
    tokenizer: Tokenizer, end_id: int, capacity: int, id_type: str, batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches):
        token_ids, offsets = tokenizer.encode(batch["text"], end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = get_parent_indices(sizes_to_offsets(piece_counts))
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_binary(token_ids.astype(id_type), piece_offsets),
            }
        )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Every ``length`` must be between 1 and ``capacity``. Packing rounds shuffle only lengths and
    ids; the other columns are materialised once and joined back at the end. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Ties in length are broken by a row hash, so
    results are deterministic. Duplicate rows are placed separately; empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = stored(
        project(
            pieces,
            piece="struct(*)",
            size="bigint(length)",
            tie="xxhash64(*)",
            id="monotonically_increasing_id()",
        )
    )
    placed = numbered.join(_compute_placements(numbered, capacity), "id")
    return placed.select("piece.*", "sequence_id", "offset")


@leaves_only_its_result
def _compute_placements(numbered: DataFrame, capacity: int) -> DataFrame:
    waiting = project(numbered, "size", "tie", "id", is_gap="false")
    placements = [project(numbered.limit(0), "id", sequence_id="id", offset="size")]
    num_sequences = 0
    while (histogram := _Census.of(waiting, capacity)).longest:
        new_sequences = numbered.sparkSession.range(
            num_sequences, num_sequences := num_sequences + histogram.sequences_needed()
        )
        gaps = project(
            new_sequences, "id", size=f"{capacity}L", tie="id", is_gap="true"
        )
        round_result = stored(
            _match(waiting.unionByName(gaps), histogram.longest, capacity)
        )
        placed = round_result.filter("sequence_id IS NOT NULL")
        placements.append(placed.select("id", "sequence_id", "offset"))
        waiting = round_result.filter(
            f"sequence_id IS NULL AND size >= {histogram.shortest}"
        )
        waiting = waiting.drop("sequence_id", "offset")
    return reduce(DataFrame.unionByName, placements)


@dataclass(frozen=True)
class _Census:
    """Histograms of piece and gap sizes, up to the sequence capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, waiting: DataFrame, capacity: int) -> "_Census":
        sizes = project(
            waiting, "is_gap", size=f"IF(size BETWEEN 1 AND {capacity}, size, 0)"
        )
        counts = np.zeros((2, capacity + 1), dtype=np.int64)
        for is_gap, size, row_count in aggregate(
            sizes, "is_gap", "size", rows="count(1)"
        ).collect():
            counts[int(is_gap), size] = row_count
        if counts[0, 0]:
            raise ValueError(
                f"{counts[0, 0]} pieces have no length from 1 to {capacity}"
            )
        return cls(*counts)

    @property
    def longest(self) -> int:
        return int(np.flatnonzero(self.pieces).max(initial=0))

    @property
    def shortest(self) -> int:
        return int(np.flatnonzero(self.pieces).min())

    def sequences_needed(self) -> int:
        """Return a lower bound on the number of new sequences required.

        For each size, pieces at least that long are compared with the gaps that could hold them, by
        both total length and count. The result is at least 1 if no gap fits the longest piece.
        """
        sizes = np.arange(len(self.pieces))
        capacity = sizes[-1]
        piece_counts, piece_volume, gap_counts, gap_volume = (
            np.cumsum(counts[::-1])[::-1]
            for counts in (
                self.pieces,
                self.pieces * sizes,
                self.gaps,
                self.gaps * sizes,
            )
        )
        lower_bound = 0
        for size in sizes[(self.pieces > 0) & (sizes > _OPENING_SHARE * self.longest)]:
            volume_bound = -((gap_volume[size] - piece_volume[size]) // capacity)
            count_bound = -(
                (gap_counts[size::size].sum() - piece_counts[size])
                // (capacity // size)
            )
            lower_bound = max(lower_bound, volume_bound, count_bound)
        return int(lower_bound)


def _match(waiting: DataFrame, longest: int, capacity: int) -> DataFrame:
    """Run one round, returning all pieces (with a placement if matched) and the resized gaps."""
    slots_expr = f"IF(is_gap, greatest(size DIV {longest}, 1), -1)"
    sort_order = [desc("size"), desc("is_gap"), "tie", "id"]
    with_totals = with_prefix_sum(
        with_columns(waiting, slots=slots_expr), "slots", sort_order
    )
    heights_expr = "IF(is_gap, sequence(total_before + 1, total_before + slots), array(total_before))"
    # Each height has at most one gap and one piece per size, so window partitions stay bounded.
    previous_gap_expr = f"""lag(IF(is_gap, struct(id, size), NULL))
        OVER (PARTITION BY height ORDER BY {_SWEEP_ORDER})"""
    stack_entries = with_columns(with_totals, height=f"explode({heights_expr})")
    stack_entries = with_columns(
        stack_entries, gap=f"IF(is_gap, struct(id, size), {previous_gap_expr})"
    )
    # Group each gap with its assigned pieces; an unmatched piece gets its own group.
    entries = with_columns(
        stack_entries.filter("NOT is_gap OR height = total_before + 1"),
        meeting="coalesce(gap.id, ~id)",
    )
    filled_expr = f"sum(IF(is_gap, 0, size)) {over(['meeting'], 'is_gap, height DESC')}"
    return project(
        with_columns(entries, filled=filled_expr),
        "tie",
        "id",
        "is_gap",
        sequence_id="IF(is_gap, NULL, gap.id)",
        offset=f"IF(is_gap, NULL, {capacity} - gap.size + filled - size)",
        size="IF(is_gap, size - filled, size)",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Combine packed ``tokenize_into_pieces`` output into one row per sequence.

    Each row holds the concatenated ``ids`` and the start offset of every piece.
    """
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return project(
        aggregate(packed_pieces, "sequence_id", length="sum(length)", parts=parts_expr),
        "sequence_id",
        "length",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
        ids="aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part))",
    )
