"""Suffix sorting of repetitive text by prefix-free parsing (Boucher et al., 2019), for one bucket within a task.

A rolling hash selects trigger strings, and the text is split into phrases that run from one trigger through the next.
No phrase suffix longer than a trigger is a prefix of another. Text suffixes can therefore be ordered by their phrase
suffixes, ranked by the dictionary's suffix array, with ties broken by the following phrases, ranked by the parse's
suffix array. A repeated phrase adds nothing to the dictionary and only one symbol to the parse.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scoreduel.llm.batches import lengths_to_offsets

TRIGGER_BYTES = 6
MEAN_PHRASE_BYTES = 48

_BASE = 0x9E3779B97F4A7C15
_KEY_BYTES = 7
_COMPARISONS_PER_BATCH = 4_096


@dataclass(frozen=True)
class Parse:
    """Texts encoded as a sequence of phrases. Each array has one entry per phrase in the sequence."""

    dictionary: list[bytes]
    symbols: np.ndarray
    starts: np.ndarray
    text_ends: np.ndarray


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash, modulo 2**64, of each ``width``-byte window. Only the high bits are well mixed."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_powers(_BASE, len(data) + 1)[1:] * data, out=prefix_sums[1:])
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return window_sums * _powers(pow(_BASE, -1, 2**64), len(window_sums))


def parse_texts(
    data: np.ndarray, bounds: np.ndarray, mean_phrase_bytes: int = MEAN_PHRASE_BYTES
) -> Parse:
    """Split the non-empty texts delimited by ``bounds`` into phrases that overlap by one trigger within a text."""
    triggers = np.flatnonzero(
        rolling_hashes(data, TRIGGER_BYTES) <= (2**64 - 1) // mean_phrase_bytes
    )
    in_bounds = (
        triggers + TRIGGER_BYTES <= bounds[np.searchsorted(bounds, triggers, "right")]
    )
    starts = np.sort(np.concatenate([triggers[in_bounds], bounds[:-1]]))
    starts = starts[np.append(True, starts[1:] != starts[:-1])]
    text_ends = bounds[np.searchsorted(bounds, starts, "right")]
    ends = np.minimum(np.append(starts[1:], len(data)) + TRIGGER_BYTES, text_ends)

    text = data.tobytes()
    phrases = [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    symbols = {phrase: symbol for symbol, phrase in enumerate(sorted(set(phrases)))}
    return Parse(
        list(symbols),
        np.fromiter(map(symbols.get, phrases), np.int64),
        starts,
        text_ends,
    )


def build_suffix_array(
    data: np.ndarray,
    bounds: np.ndarray,
    depth: int,
    mean_phrase_bytes: int = MEAN_PHRASE_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array sorted on the first ``depth`` bytes, skipping suffixes with fewer left in their text.

    Also returns a mask indicating whether each pair of adjacent suffixes shares all ``depth`` bytes.
    """
    parse = parse_texts(data, bounds, mean_phrase_bytes)
    entry_starts, dictionary_ranks = _rank_dictionary(parse.dictionary, depth)
    parse_ranks, lcp = _rank_parse(parse, data, depth)

    next_starts = np.append(parse.starts[1:], len(data))
    counts = np.maximum(
        np.minimum(next_starts, parse.text_ends - depth + 1) - parse.starts, 0
    )
    phrase_index = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(phrase_index)) - lengths_to_offsets(counts)[phrase_index]
    phrase_suffix_rank = dictionary_ranks[
        entry_starts[parse.symbols][phrase_index] + offset
    ]
    next_rank = np.append(parse_ranks[1:], 0)
    order = np.argsort(phrase_suffix_rank * len(counts) + next_rank[phrase_index])
    phrase_index = phrase_index[order]
    phrase_suffix_rank = phrase_suffix_rank[order]
    suffixes = parse.starts[phrase_index] + offset[order]

    # Adjacent entries with the same phrase suffix match if it is long enough, or if the longest common prefix (LCP)
    # of the following phrases covers the remaining bytes.
    is_match = phrase_suffix_rank[:-1] == phrase_suffix_rank[1:]
    required_lcp = depth - (next_starts[phrase_index] - suffixes)
    candidates = np.flatnonzero(is_match & (required_lcp[:-1] > TRIGGER_BYTES))
    next_lcp = _range_minima(
        lcp,
        next_rank[phrase_index[candidates]],
        next_rank[phrase_index[candidates + 1]],
    )
    is_match[candidates] = next_lcp >= required_lcp[candidates]
    return suffixes, is_match


def _rank_dictionary(phrases: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's offset in the concatenated dictionary, and the rank of the phrase suffix at every byte."""
    lengths = np.fromiter(map(len, phrases), np.int64)
    starts = lengths_to_offsets(lengths)
    suffix_lengths = np.repeat(starts[1:], lengths) - np.arange(starts[-1])
    prefixes = np.ndarray(
        len(suffix_lengths), ">u8", b"".join(phrases) + bytes(8), strides=1
    ).astype(np.uint64)
    # Each sort key packs a suffix's leading bytes and then their count, to distinguish padding from real zero bytes.
    prefix_lengths = np.minimum(suffix_lengths, _KEY_BYTES).astype(np.uint64)
    padding_bits = 64 - 8 * prefix_lengths
    return starts, _suffix_ranks(
        prefixes >> padding_bits << padding_bits | prefix_lengths,
        _KEY_BYTES,
        suffix_lengths,
        depth,
    )


def _rank_parse(
    parse: Parse, data: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each parse suffix's rank, and the longest common prefix (LCP) array in bytes, capped at ``depth``."""
    suffix_lengths = np.searchsorted(parse.starts, parse.text_ends) - np.arange(
        len(parse.starts)
    )
    order = np.argsort(_suffix_ranks(parse.symbols, 1, suffix_lengths, depth))
    starts = parse.starts[order]
    byte_lengths = (parse.text_ends - parse.starts)[order]

    windows = sliding_window_view(np.pad(data, (0, depth)), depth)
    lcp = np.minimum(byte_lengths[:-1], byte_lengths[1:])
    for batch_start in range(0, len(lcp), _COMPARISONS_PER_BATCH):
        prefixes = windows[
            starts[batch_start : batch_start + _COMPARISONS_PER_BATCH + 1]
        ]
        mismatches = prefixes[:-1] != prefixes[1:]
        batch_lcp = lcp[batch_start : batch_start + _COMPARISONS_PER_BATCH]
        np.minimum(
            batch_lcp,
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth),
            out=batch_lcp,
        )
    return np.argsort(order), lcp


def _suffix_ranks(
    keys: np.ndarray, prefix_length: int, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by their first ``depth`` symbols using prefix doubling.

    ``keys`` orders the suffixes by their first ``prefix_length`` symbols. A rank is the number of smaller suffixes,
    so equal suffixes share a rank. Only ties are re-sorted.
    """
    ranks = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        prev_ranks = ranks[tied]
        positions = np.arange(len(tied))
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        was_group_start = np.append(True, prev_ranks[1:] != prev_ranks[:-1])
        ranks[tied] += np.maximum.accumulate(
            positions * is_group_start
        ) - np.maximum.accumulate(positions * was_group_start)
        if prefix_length >= depth:
            break
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = tied[suffix_lengths[tied] >= prefix_length]
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.where(
            suffix_lengths[tied] > step, ranks.take(tied + step, mode="clip") + 1, 0
        )
        keys = ranks[tied] * (len(ranks) + 1) + next_ranks
        prefix_length = prefix_length + step
    return ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return ``min(values[start:stop])`` for each non-empty range, building a sparse table one level at a time."""
    minima = np.empty(len(starts), values.dtype)
    pending, width = np.arange(len(starts)), 1
    while len(pending):
        minima[pending] = np.minimum(
            values[starts[pending]], values[stops[pending] - width]
        )
        pending = pending[stops[pending] - starts[pending] > 2 * width]
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))
