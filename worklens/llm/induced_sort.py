"""Build a shard's suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

See Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A
suffix is *L-type* if it sorts after the next shorter one, otherwise *S-type*. An *LMS* (leftmost
S-type) suffix is an S-type suffix that follows an L-type one. Once the LMS suffixes are sorted, an
ascending pass induces all L-type suffixes and a descending pass all S-type ones: each suffix popped
from a priority queue pushes the next longer one, as a tuple of position, first symbol and LCP. The
LMS suffixes are sorted by ranking the LMS substrings and recursing on the reduced text of ranks.

Queues and results are stored on disk, and symbols are read from a memory-mapped file. The process
itself holds only a few batches of tuples, regardless of shard size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from worklens.llm.arrays import common_prefix_lengths, is_run_start
from worklens.llm.spill import SpillablePriorityQueue, Workspace

# Up to three batch-local values are packed into one 64-bit sort key.
_INDEX_BITS = 21
MAX_BATCH = 2**18
MAX_LCP = 2**16 - 2


class _SuffixBatch(NamedTuple):
    """Consecutive suffixes of an induction pass. ``common`` is the LCP with the previous suffix."""

    position: np.ndarray
    symbol: np.ndarray
    common: np.ndarray
    is_seed: np.ndarray


@dataclass(frozen=True)
class _BucketedText:
    """A text ending in a unique 0 sentinel, with the start of each *band* of its alphabet.

    A band is a range of symbol buckets: either a single bucket, or several that together hold at
    most one batch of suffixes.
    """

    symbols: np.ndarray
    bands: np.ndarray
    workspace: Workspace

    @property
    def index_type(self) -> type:
        return np.int32 if len(self.symbols) < 2**31 else np.int64

    def new_indexes(self, length: int) -> np.ndarray:
        return self.workspace.new_array(length, self.index_type)


def build_suffix_array(
    symbols: np.ndarray, alphabet_size: int, cap: int, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with its predecessor in ascending order.

    ``symbols`` must be less than ``alphabet_size`` and end in a unique 0 sentinel. LCP values are
    limited to ``cap``. Both results are memory-mapped.
    """
    if not (0 < cap <= MAX_LCP and 0 < workspace.batch <= MAX_BATCH):
        raise ValueError(
            f"The cap must be 1 to {MAX_LCP} and the batch 1 to {MAX_BATCH}"
        )
    if len(symbols) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.uint16)
    return _sort_suffixes(
        _BucketedText(symbols, np.arange(alphabet_size + 1), workspace), cap
    )


def _sort_suffixes(text: _BucketedText, cap: int) -> tuple[np.ndarray, np.ndarray]:
    end = len(text.symbols)
    suffix_array = text.new_indexes(end)
    lcp = text.workspace.new_array(end + 1, np.uint16)
    for batch in _induced_sort(text, _sort_lms_suffixes(text, cap), cap):
        start = end - len(batch.position)
        suffix_array[start:end] = batch.position[::-1]
        lcp[start + 1 : end + 1] = batch.common[::-1]
        end = start
    return suffix_array, lcp[:-1]


def _find_lms_positions(text: _BucketedText) -> np.ndarray:
    """Return the LMS positions, where the symbol decreases and the next change is an increase."""
    lms_positions = text.new_indexes(len(text.symbols) // 2 + 1)
    count = 0
    change_positions = np.empty(0, np.int64)
    is_increase = np.empty(0, bool)
    for chunk in text.workspace.batches(len(text.symbols) - 1):
        previous = text.symbols[:-1][chunk]
        current = text.symbols[1:][chunk]
        changed = np.flatnonzero(previous != current)
        change_positions = np.append(change_positions[-1:], changed + chunk.start + 1)
        is_increase = np.append(is_increase[-1:], (current > previous)[changed])
        chunk_lms = change_positions[np.flatnonzero(is_increase[1:] > is_increase[:-1])]
        lms_positions[count : count + len(chunk_lms)] = chunk_lms
        count += len(chunk_lms)
    lms_positions[count] = len(text.symbols) - 1
    return lms_positions[: count + 1]


def _rank_lms_substrings(
    text: _BucketedText, lms_positions: np.ndarray
) -> tuple[_BucketedText, np.ndarray]:
    """Return the reduced text of LMS substring ranks, and the LMS indexes sorted by rank."""
    count = len(lms_positions)
    batches = text.workspace.batches
    lms_index_lookup = text.new_indexes(len(text.symbols) // 2 + 1)
    for chunk in batches(count):
        lms_index_lookup[lms_positions[chunk] // 2] = np.arange(chunk.start, chunk.stop)

    order, end = text.new_indexes(count), count
    for batch in _induced_sort(
        text, ((lms_positions[chunk], None) for chunk in batches(count)), cap=0
    ):
        s_positions = batch.position[~batch.is_seed]
        descending_lms = s_positions[
            text.symbols[s_positions - 1] > text.symbols[s_positions]
        ]
        order[end - len(descending_lms) : end] = lms_index_lookup[
            descending_lms[::-1] // 2
        ]
        end -= len(descending_lms)

    ranks = text.new_indexes(count)
    bands = [0, 1]
    last_rank = 0
    for chunk in batches(count - 1):
        lms_indexes = order[chunk.start : chunk.stop + 1].astype(np.int64)
        starts = lms_positions[lms_indexes]
        sizes = lms_positions.take(lms_indexes + 1, mode="clip") - starts + 1
        limit = np.where(sizes[1:] == sizes[:-1], sizes[1:], 0)
        is_new = (
            common_prefix_lengths(text.symbols, starts[:-1], starts[1:], limit)
            < sizes[1:]
        )
        ranks[lms_indexes[1:]] = last_rank + np.cumsum(is_new)
        last_rank += int(is_new.sum())
        bands += [last_rank, last_rank + 1]
    return _BucketedText(ranks, np.unique(bands), text.workspace), order


def _sort_lms_suffixes(
    text: _BucketedText, cap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of LMS positions and their LCP values in ascending suffix order."""
    lms_positions = _find_lms_positions(text)
    reduced_text, order = _rank_lms_substrings(text, lms_positions)
    if reduced_text.bands[-1] < len(lms_positions):
        # Halve the cap, since each reduced symbol represents at least two original symbols.
        order, reduced_lcp = _sort_suffixes(reduced_text, (cap + 1) // 2)
    else:
        reduced_lcp = np.broadcast_to(0, len(order))

    yield lms_positions[-1:], np.zeros(1, np.uint16)
    for chunk in text.workspace.batches(len(order) - 1):
        previous = order[:-1][chunk]
        current = order[1:][chunk]
        shared_substrings = reduced_lcp[1:][chunk]
        starts = lms_positions[current]
        known_lcp = lms_positions[current + shared_substrings] - starts
        extra_lcp = common_prefix_lengths(
            text.symbols,
            lms_positions[previous] + known_lcp,
            starts + known_lcp,
            cap - known_lcp,
        )
        yield starts, np.minimum(known_lcp + extra_lcp, cap)


def _induced_sort(
    text: _BucketedText,
    lms_batches: Iterable[tuple[np.ndarray, np.ndarray | None]],
    cap: int,
) -> Iterator[_SuffixBatch]:
    """Induce all suffixes from the LMS suffixes, in descending order. ``cap=0`` skips the LCPs."""
    size, count = len(text.symbols), 0
    l_positions, lcp = text.new_indexes(size), text.workspace.new_array(
        size + 1, np.uint16
    )
    for batch in _InductionPass(text, cap, falling=False).run(lms_batches):
        induced = np.flatnonzero(~batch.is_seed)
        l_positions[count : count + len(induced)] = batch.position[induced]
        lcp[count : count + len(induced)] = batch.common[induced]
        count += len(induced)
    l_positions, lcp = l_positions[:count][::-1], lcp[1 : count + 1][::-1]
    seeds = (
        (l_positions[chunk], lcp[chunk]) for chunk in text.workspace.batches(count)
    )
    return _InductionPass(text, cap, falling=True).run(seeds)


class _InductionPass:
    """One induced sorting pass. A descending pass reverses the alphabet to reuse the same logic.

    Within each symbol's bucket the induced suffixes come first, ordered by their source suffixes,
    followed by the seeds. A tuple's priority is therefore its band, then whether it is a seed.
    """

    def __init__(self, text: _BucketedText, cap: int, falling: bool):
        self._text = text
        self._cap = cap
        self._falling = falling
        self._alphabet = int(text.bands[-1])
        self._bands = self._alphabet - text.bands[::-1] if falling else text.bands
        self._tuple = np.dtype(
            [
                ("position", text.index_type),
                ("symbol", text.symbols.dtype),
                ("common", np.uint16),
            ]
        )
        self._prefixes = _LcpTracker(text, cap) if cap else None

    def run(
        self, seeds: Iterable[tuple[np.ndarray, np.ndarray | None]]
    ) -> Iterator[_SuffixBatch]:
        """Yield the seeds merged with all suffixes they induce. Seeds must arrive in pass order."""
        with self._text.workspace.new_file() as file:
            queue = SpillablePriorityQueue(
                file, self._tuple, self._text.workspace.batch
            )
            for position, lcp in seeds:
                symbol, order = _stable_sort(
                    self._symbols_at(position), np.arange(len(position))
                )
                self._push(
                    queue, position[order], symbol, lcp[order] if self._cap else 0, True
                )
            while (priority := queue.lowest()) is not None:
                band, is_seed = divmod(priority, 2)
                low, high = self._bands[band : band + 2].tolist()
                if high - low == 1:
                    yield self._pass_on(
                        queue, _unpack_suffixes(queue.pop(priority), bool(is_seed)), low
                    )
                else:
                    pending = [
                        _unpack_suffixes(queue.pop(2 * band + k), k)
                        for k in (False, True)
                    ]
                    yield self._pass_on(
                        queue, self._whole_band(*pending, low, high), high
                    )

    def _symbols_at(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._text.symbols.take(positions).astype(np.int64)
        return self._alphabet - 1 - symbols if self._falling else symbols

    def _push(
        self,
        queue: SpillablePriorityQueue,
        position: np.ndarray,
        symbol: np.ndarray,
        lcp: np.ndarray | int,
        is_seed: bool,
    ) -> None:
        """Enqueue suffix tuples, which must already be sorted by symbol."""
        tuples = np.empty(len(position), self._tuple)
        tuples["position"], tuples["symbol"], tuples["common"] = position, symbol, lcp
        band_counts = np.diff(np.searchsorted(symbol, self._bands))
        queue.push(
            np.repeat(2 * np.arange(len(band_counts)) + is_seed, band_counts), tuples
        )

    def _pass_on(
        self, queue: SpillablePriorityQueue, batch: _SuffixBatch, min_symbol: int
    ) -> _SuffixBatch:
        """Enqueue the suffixes ``batch`` induces. Those below ``min_symbol`` are already in it."""
        prev_symbols = self._symbols_at(batch.position - 1)
        sources = np.flatnonzero(prev_symbols >= batch.symbol + batch.is_seed)
        symbol, sources = _stable_sort(prev_symbols[sources], sources)
        num_placed = np.searchsorted(symbol, min_symbol)
        lcp = (
            self._prefixes.induce(batch, sources, symbol, num_placed)
            if self._prefixes
            else 0
        )
        # The text is treated as cyclic, so its first suffix induces the 0 sentinel.
        position = batch.position[sources[num_placed:]] - 1
        position[position < 0] = len(self._text.symbols) - 1
        self._push(queue, position, symbol[num_placed:], lcp, False)
        return batch

    def _whole_band(
        self, induced: _SuffixBatch, seeds: _SuffixBatch, low: int, high: int
    ) -> _SuffixBatch:
        """Sort a band's suffixes together with all suffixes they induce within the band.

        This avoids a queue round trip for each of many rare symbols. Suffixes induced here are
        ranked by symbol and then by their source's rank, which is resolved by pointer doubling.
        """
        frontier = _SuffixBatch(*map(np.concatenate, zip(induced, seeds)))
        count = len(frontier.position)
        levels, sources = [frontier], [np.arange(count)]
        initial_order = [np.arange(count) + frontier.is_seed]
        while len(frontier.position):
            prev_symbols = self._symbols_at(frontier.position - 1)
            in_band = np.flatnonzero(
                (prev_symbols >= frontier.symbol + frontier.is_seed)
                & (prev_symbols < high)
            )
            sources.append(count - len(frontier.position) + in_band)
            initial_order.append(np.full(len(in_band), len(induced.position)))
            unknown_lcp = np.full(len(in_band), _LcpTracker.UNKNOWN, np.uint16)
            is_seed = np.zeros(len(in_band), bool)
            frontier = _SuffixBatch(
                frontier.position[in_band] - 1,
                prev_symbols[in_band],
                unknown_lcp,
                is_seed,
            )
            levels.append(frontier)
            count += len(in_band)

        band = _SuffixBatch(*map(np.concatenate, zip(*levels)))
        source = np.concatenate(sources)
        ranks = band.symbol - low
        tiebreakers = np.concatenate(initial_order)
        while True:
            keys, order = _stable_sort(
                ranks << _INDEX_BITS | tiebreakers, np.arange(count)
            )
            is_new = is_run_start(keys)
            if is_new.all():
                return _SuffixBatch(*(column[order] for column in band))
            ranks[order] = np.cumsum(is_new)
            tiebreakers = ranks[source]
            source = source[source]


class _LcpTracker:
    """Tracks LCP values across the batches of an induction pass.

    The LCP of two adjacent suffixes in a bucket is one plus the LCP of their sources, which is the
    range minimum of the LCP values between those sources. From earlier batches, only values
    smaller than every later value are retained, so the state size is bounded by the cap.
    """

    UNKNOWN = MAX_LCP + 1

    def __init__(self, text: _BucketedText, cap: int):
        self._symbols, self._cap = text.symbols, cap
        self._after_last_source = text.new_indexes(int(text.bands[-1]))
        self._low_ranks = np.empty(0, np.int64)
        self._low_values = np.empty(0, np.uint16)
        self._swept, self._last_position = 0, -1

    def induce(
        self,
        batch: _SuffixBatch,
        sources: np.ndarray,
        symbol: np.ndarray,
        num_placed: int,
    ) -> np.ndarray:
        """Fill in ``batch.common`` and return the LCP values of the suffixes still to be enqueued.

        ``sources`` are sorted by ``symbol``, the first symbol of the suffix each one induces. The
        suffixes induced by the first ``num_placed`` sources are already in ``batch``.
        """
        self._compare_first_seeds(batch)
        num_retained = len(self._low_values)
        first_in_bucket = np.flatnonzero(is_run_start(symbol))
        last_in_bucket = np.append(first_in_bucket, len(symbol))[1:] - 1
        start_ranks = self._after_last_source[symbol[first_in_bucket]]
        self._after_last_source[symbol[first_in_bucket]] = (
            self._swept + sources[last_in_bucket] + 1
        )

        ends = num_retained + sources + 1
        starts = np.roll(ends, 1)
        starts[first_in_bucket] = np.searchsorted(self._low_ranks, start_ranks)
        lcp_limits = np.full(len(sources), self._cap, np.uint16)
        lcp_limits[first_in_bucket[start_ranks == 0]] = 0

        lcp = np.concatenate([self._low_values, batch.common])
        unknown = np.flatnonzero(lcp == self.UNKNOWN)
        upper_bounds = lcp_limits[:num_placed]
        while (lcp[unknown] != upper_bounds).any():
            lcp[unknown] = upper_bounds
            upper_bounds = np.minimum(
                _range_minima(lcp, starts[:num_placed], ends[:num_placed]) + 1,
                upper_bounds,
            )
        batch.common[:] = lcp[num_retained:]
        self._remember(lcp)
        return np.minimum(
            _range_minima(lcp, starts[num_placed:], ends[num_placed:]) + 1,
            lcp_limits[num_placed:],
        )

    def _compare_first_seeds(self, batch: _SuffixBatch) -> None:
        """Compute the LCP of each bucket's first seed, which is at most a run of its symbol."""
        first_seeds = np.flatnonzero(batch.is_seed & (batch.common == 0))
        prev_positions = np.where(
            first_seeds > 0, batch.position[first_seeds - 1], self._last_position
        )
        limit = np.where(prev_positions < 0, 0, self._cap)
        batch.common[first_seeds] = common_prefix_lengths(
            self._symbols, prev_positions, batch.position[first_seeds], limit
        )
        self._last_position = batch.position[-1]

    def _remember(self, lcp: np.ndarray) -> None:
        num_new = len(lcp) - len(self._low_values)
        ranks = np.append(
            self._low_ranks, np.arange(self._swept, self._swept + num_new)
        )
        minima_indexes = np.flatnonzero(is_run_start(np.minimum.accumulate(lcp[::-1])))
        minima_indexes = len(lcp) - 1 - minima_indexes[::-1]
        self._low_ranks, self._low_values = ranks[minima_indexes], lcp[minima_indexes]
        self._swept += num_new


def _unpack_suffixes(tuples: np.ndarray, is_seed: bool) -> _SuffixBatch:
    position, symbol = (
        tuples[name].astype(np.int64) for name in ("position", "symbol")
    )
    return _SuffixBatch(
        position, symbol, tuples["common"].copy(), np.full(len(tuples), is_seed)
    )


def _stable_sort(
    keys: np.ndarray, indexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort keys and their ascending indexes by key. 16-bit keys use NumPy's radix sort."""
    if keys.max(initial=0) < 2**16:
        order = np.argsort(keys.astype(np.uint16), kind="stable")
        return keys[order], indexes[order]
    packed = keys << _INDEX_BITS | indexes
    packed.sort()
    return packed >> _INDEX_BITS, packed & (2**_INDEX_BITS - 1)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]`` using a sparse table."""
    levels = (np.frexp(ends - starts)[1] - 1).astype(np.int64)
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        half = 1 << level
        np.minimum(
            table[level, :-half], table[level, half:], out=table[level + 1, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )
