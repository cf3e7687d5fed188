"""Find duplicate byte strings by building one suffix array per shard and merging them with binary search."""

import numpy as np

from openbell.llm.arrays import mark_run_starts

# Small enough to fit in the CPU cache, which keeps the random reads during prefix doubling cheap.
SHARD_BYTES = 2**18

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
_POSITION_MASK = 2**_POSITION_BITS - 1
_INITIAL_DEPTH = 5
_LANE_SIZE = 16


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def build_suffix_array(data: np.ndarray, limit: int) -> np.ndarray:
    """Sort the suffixes of ``data`` (under 2 MiB) by at least their first ``limit`` bytes.

    Uses Larsson-Sadakane prefix doubling. Suffixes that share a prefix of the current depth form a group,
    ranked by its position in the array. Each pass sorts only the groups with multiple suffixes, by the
    rank of the suffix that starts ``depth`` bytes later, which doubles the depth.
    """
    size = len(data)
    if size > _POSITION_MASK:
        raise ValueError(f"A shard holds {_POSITION_MASK} bytes at most.")
    order = np.arange(size)
    unsorted = np.arange(size)
    rank = np.zeros(size + 1, np.int32)
    prefixes = (
        sliding_uint64_view(data)[:size].byteswap() >> 8 * (8 - _INITIAL_DEPTH)
    ).view(np.int64)
    # Include the length in the key so that a short suffix sorts before a longer one that continues with zero bytes.
    keys = (
        prefixes << 3 | np.minimum(size - order, _INITIAL_DEPTH)
    ) << _POSITION_BITS | order
    depth = _INITIAL_DEPTH
    while len(unsorted):
        keys.view(np.uint64).sort()
        order[unsorted] = suffixes = keys & _POSITION_MASK
        if depth >= limit:
            break
        is_group_start = mark_run_starts(keys >> _POSITION_BITS)
        rank[suffixes] = group_ranks = (
            np.maximum.accumulate(unsorted * is_group_start) + 1
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = (
            group_ranks[tied] << _POSITION_BITS
            | rank.take(suffixes + depth, mode="clip")
        ) << _POSITION_BITS | suffixes
        depth *= 2
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``limit``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from one position to the next,
    so each comparison resumes from there. The text is split into short lanes that are processed in lockstep.
    """
    size = len(data)
    words = sliding_uint64_view(data).copy()
    n_lanes = len(data) // _LANE_SIZE + 1
    predecessors = np.full(n_lanes * _LANE_SIZE, size)
    predecessors[order[1:]] = order[:-1]
    predecessors_by_step = predecessors.reshape(n_lanes, _LANE_SIZE).T.copy()
    lcp = np.zeros((_LANE_SIZE, n_lanes), np.int32)

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        difference = words.take(left, mode="clip") ^ words.take(right, mode="clip")
        return np.bitwise_count(~difference & (difference - 1)) >> 3

    pos = np.arange(n_lanes) * _LANE_SIZE
    length = np.zeros(n_lanes, np.int64)
    for step, pred_pos in enumerate(predecessors_by_step):
        max_length = np.clip(size - np.maximum(pos, pred_pos), 0, limit)
        # Suffixes tied up to the limit are in arbitrary order, so reuse their LCP only for the same pair shifted by one.
        length = np.maximum(length - 1, 0) * (
            (length < limit) | (pred_pos == predecessors_by_step[step - 1] + 1)
        )
        length += (n_matched := count_matching_bytes(pos + length, pred_pos + length))
        lanes = np.flatnonzero((n_matched == 8) & (length < max_length))
        while len(lanes):
            offset = length[lanes]
            length[lanes] = offset = offset + (
                n_matched := count_matching_bytes(
                    pos[lanes] + offset, pred_pos[lanes] + offset
                )
            )
            lanes = lanes[(n_matched == 8) & (offset < max_length[lanes])]
        lcp[step] = length = np.minimum(length, max_length)
        pos += 1
    return lcp.T.ravel().take(order)


def _merge(
    strings: np.ndarray, existing: np.ndarray, incoming: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs of distinct strings, given as positions, and return each incoming canonical position too."""
    if not len(existing):
        return incoming, incoming
    keys = strings[existing]
    queries = strings[incoming]
    insert_idx = np.searchsorted(keys, queries)
    nearest = np.minimum(insert_idx, len(existing) - 1)
    is_new = keys[nearest] != queries
    return np.insert(existing, insert_idx[is_new], incoming[is_new]), np.where(
        is_new, incoming, existing[nearest]
    )


def find_canonical_starts(
    data: np.ndarray, starts: np.ndarray, width: int, shard_bytes: int = SHARD_BYTES
) -> np.ndarray:
    """Map each start offset to a canonical start offset shared by all identical ``width``-byte strings."""
    is_start = np.zeros(len(data), bool)
    canonical_starts = np.zeros(len(data), np.int32)
    merged = starts[:0]
    is_start[starts] = True
    strings = np.ndarray(max(len(data) - width + 1, 0), f"S{width}", data, strides=(1,))
    for shard_start in range(0, len(strings), shard_bytes):
        shard = data[shard_start : shard_start + shard_bytes + width - 1]
        order = build_suffix_array(shard, width)
        group_ids = np.cumsum(
            build_lcp_array(shard, order, width) < width, dtype=np.int32
        )
        is_selected = is_start[shard_start:][order] & (order < shard_bytes)
        positions = order[is_selected] + shard_start
        is_group_start = mark_run_starts(group_ids[is_selected])
        merged, canonical_by_group = _merge(strings, merged, positions[is_group_start])
        canonical_starts[positions] = canonical_by_group[np.cumsum(is_group_start) - 1]
    return canonical_starts[starts]
