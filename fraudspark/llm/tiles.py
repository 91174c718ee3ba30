"""Per-task stage of a grouped prefix join: filter group pairs, expand them to candidate pairs and verify those."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fraudspark.llm.batches import Columns
from fraudspark.llm.ragged import Ragged, ranges, run_starts

EDGE_SCHEMA = "node long, other long, jaccard double"


def link_tiles(percent: int, spanning: bool, members: pa.Table) -> Columns:
    """Find the similarity edges within each tile. ``members`` must be sorted by ``tile`` and ``group``.

    Sets with the same ``label`` are not compared. With ``spanning``, each edge found merges two labels, so only
    the edges needed to connect the tile's components are verified and returned.
    """
    sets = Ragged.of_lists(members["shared"])
    tiles, nodes, labels, groups, sizes, n_prefix = (
        members[name].to_numpy()
        for name in ("tile", "node", "label", "group", "size", "n_prefix")
    )
    edges = [(nodes[:0], nodes[:0], np.empty(0))]
    for start, end in pairwise([*run_starts(tiles), len(tiles)]):
        rows = np.arange(start, end)
        tile = _Tile(
            sets.take(rows), groups[rows], sizes[rows], n_prefix[rows], percent
        )
        for row, matches, similarities in tile.links(labels[rows], spanning):
            edges.append(
                (
                    np.full(len(matches), nodes[start + row]),
                    nodes[start + matches],
                    similarities,
                )
            )
    return dict(zip(("node", "other", "jaccard"), map(np.concatenate, zip(*edges))))


class _Tile:
    """Shingle sets compared within one task, with an inverted index over their group prefixes."""

    def __init__(
        self,
        sets: Ragged,
        groups: np.ndarray,
        sizes: np.ndarray,
        n_prefix: np.ndarray,
        percent: int,
    ):
        shingles = pa.array(sets.values).dictionary_encode()
        self.sets = Ragged(shingles.indices.to_numpy(), sets.offsets)
        self.marks = np.zeros(len(shingles.dictionary), np.int8)
        self.sizes, self.percent = sizes, percent

        group_starts = run_starts(groups)
        self.members = Ragged(
            np.arange(len(groups)), np.append(group_starts, len(groups))
        )
        self.prefixes = ranges(sets.offsets[group_starts], n_prefix[group_starts])
        self.posting_groups = self.prefixes.owners()
        self.posting_shingles = self.sets.values[self.prefixes.values]
        self.posting_sizes = sizes[group_starts][self.posting_groups]
        suffix_lengths = (
            sets.offsets[group_starts + 1][self.posting_groups] - self.prefixes.values
        )
        self.posting_reaches = (
            suffix_lengths * (100 + percent) // percent - self.posting_sizes
        )
        self.index = Ragged.of_owners(
            np.argsort(self.posting_shingles), self.posting_shingles, len(self.marks)
        )

    def links(
        self, labels: np.ndarray, spanning: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each row index with the later rows it matches and their Jaccard similarities."""
        for group in range(self.members.n_sequences):
            if (labels == labels[0]).all():
                return
            candidates = self.members.take(self._partner_groups(group)).values
            for row in self.members.sequence(group):
                row_candidates = candidates[
                    (candidates > row) & (labels[candidates] != labels[row])
                ]
                matches, similarities = self._verify(row, row_candidates)
                if spanning:
                    merged_labels, first_indices = np.unique(
                        labels[matches], return_index=True
                    )
                    matches = matches[first_indices]
                    similarities = similarities[first_indices]
                    labels = np.where(
                        np.isin(labels, merged_labels), labels[row], labels
                    )
                yield row, matches, similarities

    def _partner_groups(self, group: int) -> np.ndarray:
        """Return groups that share a prefix shingle with ``group``, early enough in both to reach the minimum overlap."""
        group_postings = np.arange(*self.prefixes.offsets[group : group + 2])
        posting_lists = self.index.take(self.posting_shingles[group_postings])
        left = group_postings[posting_lists.owners()]
        right = posting_lists.values
        sizes = self.posting_sizes
        max_sizes = self.posting_reaches
        candidate_postings = right[
            (sizes[right] <= max_sizes[left]) & (sizes[left] <= max_sizes[right])
        ]
        return np.flatnonzero(np.bincount(self.posting_groups[candidate_postings]))

    def _verify(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_sets = self.sets.take(candidates)
        self.marks[self.sets.sequence(row)] = 1
        overlaps = np.add.reduceat(
            self.marks[candidate_sets.values], candidate_sets.offsets[:-1], dtype=int
        )
        self.marks[self.sets.sequence(row)] = 0
        union_sizes = self.sizes[row] + self.sizes[candidates] - overlaps
        is_match = 100 * overlaps >= self.percent * union_sizes
        return candidates[is_match], overlaps[is_match] / union_sizes[is_match]
