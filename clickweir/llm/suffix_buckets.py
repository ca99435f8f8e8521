"""NumPy routines for finding repeated substrings within one task. Symbols are bytes or wider unsigned integers."""

from collections.abc import Iterator

import numpy as np

from clickweir.llm.batches import expand_ranges, run_start_mask

_GRAM_BYTES = 8
_WINDOWS_PER_STEP = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15


def find_repeat_starts(
    content: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions of all repeated substrings of `length` symbols in concatenated texts.

    Suffixes are sorted to that depth by bucket-pointer refinement (Schürmann and Stoye, 2007). They
    are first bucketed by their leading q-gram, and each position points to its bucket. A bucket is refined
    by sorting it on the pointers found at a later offset. The updated pointers describe longer prefixes,
    so each pass doubles the depth. Suffixes that are too short or in singleton buckets are dropped.
    """
    size = len(content)
    symbol_bytes = content.itemsize
    depth = min(_GRAM_BYTES // symbol_bytes, length)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    suffixes = np.flatnonzero(suffix_lengths >= depth)
    padded = np.concatenate([content, np.zeros(_GRAM_BYTES, content.dtype)])
    keys = np.ndarray(size, ">u8", padded, strides=symbol_bytes)[suffixes] >> np.uint64(
        8 * (_GRAM_BYTES - depth * symbol_bytes)
    )
    bucket_pointers = np.zeros(size, np.int64)
    while True:
        order = np.argsort(keys)
        is_bucket_start = run_start_mask(keys[order])
        is_repeated = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        suffixes = suffixes[order[is_repeated]]
        bucket_ids = np.cumsum(is_bucket_start[is_repeated])
        if depth == length:
            return np.sort(suffixes)
        bucket_pointers[:] = 0
        bucket_pointers[suffixes] = bucket_ids
        offset = min(depth, length - depth)
        depth += offset
        next_bucket_ids = bucket_pointers[np.minimum(suffixes + offset, size - 1)]
        is_candidate = (suffix_lengths[suffixes] >= depth) & (next_bucket_ids > 0)
        suffixes = suffixes[is_candidate]
        keys = (bucket_ids * size + next_bucket_ids)[is_candidate]


def split_runs_by_anchor(
    content: np.ndarray, offsets: np.ndarray, length: int, grams_per_window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Split the sliding windows of `length` symbols in concatenated texts into runs that share an anchor.

    A window's anchor is its minimizer: the minimum rolling hash of its `grams_per_window` overlapping q-grams.
    Identical windows always share an anchor, and adjacent windows usually do.

    Yields arrays of each run's start position, window count (at most `grams_per_window`), anchor, and
    whether the anchor recurs within the run, which is required for a window to repeat within it.
    """
    gram_length = length - grams_per_window + 1
    powers, inverse_powers = (
        np.cumprod(np.full(_WINDOWS_PER_STEP + length, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    for chunk_start in range(0, len(content) - length + 1, _WINDOWS_PER_STEP):
        chunk = content[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1]
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(chunk * inverse_powers[: len(chunk)])]
        )
        hashes = (prefix_sums[gram_length:] - prefix_sums[:-gram_length]) * powers[
            gram_length : len(prefix_sums)
        ]
        anchors = _sliding_minimum(hashes, grams_per_window)

        is_run_start = run_start_mask(anchors)
        local_offsets = (
            offsets[
                np.searchsorted(offsets, chunk_start) : np.searchsorted(
                    offsets, chunk_start + len(chunk)
                )
            ]
            - chunk_start
        )
        boundaries = np.concatenate([local_offsets, local_offsets - length + 1])
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        starts = np.flatnonzero(is_run_start)
        n_windows = np.diff(starts, append=len(anchors))
        recurs = np.logical_or.reduceat(
            np.append(False, hashes[: len(anchors) - 1] == anchors[1:]) & ~is_run_start,
            starts,
        )

        fits_in_text = (
            chunk_start + starts + length
            <= offsets[np.searchsorted(offsets, chunk_start + starts, "right")]
        )
        n_splits = fits_in_text * -(-n_windows // grams_per_window)
        run_idx = np.repeat(np.arange(len(starts)), n_splits)
        split_offsets = expand_ranges(0, n_splits) * grams_per_window
        yield chunk_start + starts[run_idx] + split_offsets, np.minimum(
            n_windows[run_idx] - split_offsets, grams_per_window
        ), anchors[starts[run_idx]], recurs[run_idx]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
