"""Build a shard's suffix array and longest common prefix (LCP) array by external-memory induced sorting.

This follows SA-IS (Nong, Zhang and Chan) in its priority-queue form with induced LCP values
(Bingmann, Fischer and Osipov). A suffix is *L-type* if it sorts after the next one and *S-type* otherwise;
an S-type suffix that follows an L-type one is *LMS* (leftmost S-type). Sorted LMS suffixes induce the order
of the L-type suffixes, which in turn induce the order of the S-type ones. The LMS suffixes are sorted by
recursing on the lexicographic names of the LMS substrings between them.

The queues, the text and every other array that grows with the shard come from a `SpillAllocator`. Only
chunks of them are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from scanledger.llm import arrays
from scanledger.llm.spill import SpillAllocator

# Enqueue single-symbol runs in one step once they would otherwise take about this many steps.
_LONG_RUN_THRESHOLD = 4


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, spill: SpillAllocator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `text` and each suffix's LCP with the previous entry, capped at `max_lcp`."""
    level = _Level(text, alphabet_size, max_lcp, spill)
    names, n_distinct, order = level.name_stretches()
    if n_distinct < len(names):
        order, reduced_lcp = sort_suffixes(names, n_distinct, max_lcp, spill)
    else:
        reduced_lcp = spill.zeros(len(names), level.common_type)
    return level.induce(level.sorted_valleys(order, reduced_lcp), with_common=True)


class _MonotonePriorityQueue:
    """A monotone priority queue of (suffix, LCP) tuples, FIFO within each priority.

    The number of tuples per priority is known in advance, so each priority has its own bucket in one array.
    Popping scans that array from front to back, up to the first unfilled slot.
    """

    def __init__(self, bucket_sizes: np.ndarray, level: "_Level"):
        self.tails = level.spill.zeros(len(bucket_sizes) + 1, level.index_type)
        np.cumsum(bucket_sizes, dtype=level.index_type, out=self.tails[1:])
        self.ends = level.spill.zeros(len(bucket_sizes), level.index_type)
        self.ends[:] = self.tails[1:]
        self.suffixes = level.spill.zeros(int(self.tails[-1]), level.index_type)
        self.suffixes.fill(-1)
        self.common = level.spill.zeros(len(self.suffixes) + 1, level.common_type)
        self.chunk = level.spill.chunk

    def push(
        self,
        priorities: np.ndarray,
        suffixes: np.ndarray,
        lcp: np.ndarray | None = None,
    ) -> None:
        """Enqueue tuples, which must already be sorted by priority."""
        slots = self.tails[priorities] + arrays.positions_in_runs(
            arrays.run_start_mask(priorities)
        )
        self.tails[priorities] = slots + 1
        self.suffixes[slots] = suffixes
        if lcp is not None:
            self.common[slots] = lcp

    def pops(self) -> Iterator[tuple[int, np.ndarray]]:
        """Drain the queue in order as (start rank, suffixes) batches. Pushing during iteration is allowed."""
        head = 0
        while head < len(self.suffixes):
            batch = self.suffixes[head : head + self.chunk]
            gap = batch.argmin()
            batch = batch[:gap] if batch[gap] < 0 else batch
            yield head, batch.astype(np.intp)
            head += len(batch)


class _Level:
    """One SA-IS recursion level. A suffix's priority is twice its first symbol, plus one if it is S-type."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, max_lcp: int, spill: SpillAllocator
    ):
        self.text = text
        self.depth = max_lcp
        self.spill = spill
        self.index_type = np.int32 if len(text) < 1 << 30 else np.int64
        self.common_type = np.min_scalar_type(max_lcp + 1)
        self.priorities = spill.zeros(
            len(text), np.int16 if alphabet_size <= 256 else self.index_type
        )
        self.repeats = spill.zeros(len(text), self.common_type)
        self._classify()
        self.valleys = spill.concatenate(
            map(self._valleys_in, spill.chunks(len(text))), self.index_type
        )
        self.sizes, self.rising_sizes = (
            spill.zeros(2 * alphabet_size, self.index_type) for _ in range(2)
        )
        for chunk in spill.chunks(len(text)):
            np.add.at(self.sizes, self.priorities[chunk], self.index_type(1))
        self.rising_sizes[::2] = self.sizes[::2]
        for chunk in spill.chunks(len(self.valleys)):
            np.add.at(
                self.rising_sizes,
                self.priorities[self.valleys[chunk]],
                self.index_type(1),
            )

    def name_stretches(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Return each LMS substring's name (dense rank), the number of distinct names, and the substring sort order."""
        spill = self.spill
        lms_positions = self.valleys
        n_lms = len(self.valleys)
        suffixes, _ = self.induce(
            ((lms_positions[chunk], None) for chunk in spill.chunks(n_lms)),
            with_common=False,
        )
        lms_id_by_position = spill.zeros(len(self.text), self.index_type)
        for chunk in spill.chunks(n_lms):
            lms_id_by_position[lms_positions[chunk]] = (
                np.arange(chunk.start, chunk.stop) + 1
            )
        lms_id_chunks = (
            lms_id_by_position[suffixes[chunk]] for chunk in spill.chunks(len(suffixes))
        )
        order = spill.concatenate(
            (chunk[chunk > 0] - 1 for chunk in lms_id_chunks), self.index_type
        )

        names = spill.zeros(n_lms, self.index_type)
        last_name = 0
        for chunk in spill.chunks(n_lms - 1):
            neighbours = order[chunk.start : chunk.stop + 1]
            starts = lms_positions[neighbours]
            # The last LMS substring extends to the end of the text and is unique; it is the only one given length 1.
            lengths = lms_positions[np.minimum(neighbours + 1, n_lms - 1)] - starts + 1
            limits = np.where(lengths[:-1] == lengths[1:], lengths[1:], 0)
            lcp = self._extend(starts[:-1], starts[1:], np.zeros_like(limits), limits)
            names[neighbours[1:]] = last_name + np.cumsum(lcp < lengths[1:])
            last_name = int(names[neighbours[-1]])
        return names, last_name + 1, order

    def sorted_valleys(
        self, order: np.ndarray, reduced_lcp: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted LMS suffixes and their LCPs, converting the reduced text's LCPs from names to symbols."""
        for chunk in self.spill.chunks(len(order)):
            starts = self.valleys[order[chunk]]
            prev_starts = np.append(self.valleys[order[chunk.start - 1]], starts[:-1])
            known_lcp = self.valleys[order[chunk] + reduced_lcp[chunk]] - starts
            yield starts, self._extend(prev_starts, starts, known_lcp, self.depth)

    def induce(
        self, seeds: Iterator[tuple], with_common: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce all suffixes from the LMS seeds: L-type in an ascending pass, then S-type in a descending pass."""
        asc_queue = _MonotonePriorityQueue(self.rising_sizes, self)
        asc_queue.push(self.priorities[-1:], np.array([len(self.text) - 1]))
        self._sweep(asc_queue, seeds, with_common)
        # Reversing the priorities lets the descending pass reuse the same sweep, seeded with the L-type suffixes.
        self._turn_round()
        desc_queue = _MonotonePriorityQueue(self.sizes[::-1], self)
        self._sweep(
            desc_queue,
            self._seeds_among(asc_queue.suffixes[::-1], asc_queue.common[:0:-1]),
            with_common,
        )
        self._turn_round()
        return desc_queue.suffixes[::-1], desc_queue.common[:0:-1]

    def _sweep(
        self, queue: _MonotonePriorityQueue, seeds: Iterator[tuple], with_common: bool
    ) -> None:
        """Run one induction pass from odd-priority seeds. Popping suffix i pushes i - 1 if that has even priority."""
        for suffixes, lcp in seeds:
            priorities, order = _sort_by_priority(
                self.priorities[suffixes], np.arange(len(suffixes))
            )
            queue.push(priorities, suffixes[order], lcp[order] if with_common else None)
        minima = _RangeMinima(self) if with_common else None
        for head, suffixes in queue.pops():
            prev_priorities = self.priorities[suffixes - 1]
            inducers = np.flatnonzero((prev_priorities & 1 == 0) & (suffixes > 0))
            priorities, inducers = _sort_by_priority(
                prev_priorities[inducers], inducers
            )
            lcp = None
            if with_common:
                self._mend_seams(queue, head, suffixes)
                lcp = minima.induced(
                    queue.common[head : head + len(suffixes) + 1],
                    head,
                    priorities,
                    inducers,
                )
            queue.push(priorities, suffixes[inducers] - 1, lcp)
            if head + len(suffixes) < len(queue.suffixes):
                self._unroll_runs(queue, head + len(suffixes))

    def _unroll_runs(self, queue: _MonotonePriorityQueue, head: int) -> None:
        """Prefill the entries that the suffixes at `head` will push to their own bucket, so they pop in one batch.

        In a single-symbol run, each suffix induces the next one to be popped. Periodic text has such runs at
        some recursion level and would cost one batch per symbol. Runs are interleaved round-robin until exhausted.
        """
        priority = self.priorities.item(queue.suffixes.item(head))
        tail = queue.tails.item(priority)
        free_slots = queue.ends.item(priority) - tail
        pending = queue.suffixes[head:tail]
        if min(free_slots, self.spill.chunk) < _LONG_RUN_THRESHOLD * (len(pending) + 1):
            return
        candidates = (
            pending
            - np.arange(1, min(free_slots, self.spill.chunk // len(pending)) + 1)[
                :, None
            ]
        )
        in_run = (candidates >= 0) & (
            self.priorities.take(candidates, mode="clip") == priority
        )
        suffixes = candidates[np.logical_and.accumulate(in_run)]
        previous = np.append(pending[-1], suffixes[:-1])
        slots = slice(tail, tail + len(suffixes))
        shorter_run = np.minimum(self.repeats[previous], self.repeats[suffixes])
        queue.suffixes[slots], queue.common[slots] = suffixes, self._extend(
            previous, suffixes, shorter_run, self.depth
        )

    def _mend_seams(
        self, queue: _MonotonePriorityQueue, head: int, suffixes: np.ndarray
    ) -> None:
        """Set the LCPs at bucket boundaries, where adjacent suffixes share at most the run of their first symbol."""
        neighbours = np.concatenate(
            [queue.suffixes[head - 1 : head] if head else suffixes[:1], suffixes]
        )
        priorities = self.priorities[neighbours]
        boundaries = np.flatnonzero(priorities[:-1] != priorities[1:])
        shorter_run = np.minimum(
            self.repeats[neighbours[boundaries]], self.repeats[suffixes[boundaries]]
        )
        queue.common[head + boundaries] = shorter_run * (
            priorities[boundaries] ^ priorities[boundaries + 1] == 1
        )
        queue.common[0] = 0

    def _seeds_among(
        self, suffixes: np.ndarray, lcp: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in self.spill.chunks(len(suffixes)):
            seed_indices = np.flatnonzero(self.priorities[suffixes[chunk]] & 1 == 1)
            yield suffixes[chunk][seed_indices], lcp[chunk][seed_indices]

    def _turn_round(self) -> None:
        np.subtract(len(self.sizes) - 1, self.priorities, out=self.priorities)

    def _classify(self) -> None:
        """Compute each suffix's priority and the run length of its first symbol, scanning right to left."""
        next_symbol = -1
        next_is_s_type = False
        next_run_length = 0
        for chunk in reversed(list(self.spill.chunks(len(self.text)))):
            symbols = np.append(self.text[chunk].astype(np.int64), next_symbol)
            is_run_start = arrays.run_start_mask(symbols)
            run_ids = np.cumsum(is_run_start[:-1]) - 1
            starts = np.flatnonzero(is_run_start)
            is_s_type = np.append(np.diff(symbols[starts]) > 0, next_is_s_type)[run_ids]
            lengths = np.append(starts[1:], len(run_ids) + next_run_length)[
                run_ids
            ] - np.arange(len(run_ids))
            self.priorities[chunk], self.repeats[chunk] = 2 * symbols[
                :-1
            ] + is_s_type, np.minimum(lengths, self.depth)
            next_symbol = symbols[0]
            next_is_s_type = is_s_type[0]
            next_run_length = lengths[0]

    def _valleys_in(self, chunk: slice) -> np.ndarray:
        is_s_type = self.priorities[chunk.start : chunk.stop + 1] & 1
        return np.flatnonzero(is_s_type[1:] > is_s_type[:-1]) + chunk.start + 1

    def _extend(
        self,
        left: np.ndarray,
        right: np.ndarray,
        known_lcp: np.ndarray,
        limits: np.ndarray | int,
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair, starting from the lower bound `known_lcp` and stopping at `limits`."""
        limits = np.minimum(limits, len(self.text) - np.maximum(left, right))
        lcp = np.minimum(known_lcp, limits)
        active = np.flatnonzero(lcp < limits)
        while len(active):
            offsets = lcp[active]
            active = active[
                self.text[left[active] + offsets] == self.text[right[active] + offsets]
            ]
            lcp[active] += 1
            active = active[lcp[active] < limits[active]]
        return lcp


class _RangeMinima:
    """Range minimum queries for inducing LCP values.

    The LCP of two suffixes pushed consecutively to a bucket is one more than the LCP of their inducers,
    which is the minimum LCP popped between them. For the range before the current batch, it is enough to
    track, for each value up to the LCP cap, the last rank whose LCP did not exceed that value.
    """

    def __init__(self, level: _Level):
        self.depth = level.depth
        self.after_inducer = level.spill.zeros(len(level.sizes), level.index_type)
        self.last_rank = np.full(level.depth + 1, -1)

    def induced(
        self, lcp: np.ndarray, head: int, priorities: np.ndarray, inducers: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the induced suffixes. `lcp` covers the batch at `head` plus one trailing element."""
        min_lcp = np.empty(len(inducers), lcp.dtype)
        min_lcp[1:] = np.minimum.reduceat(lcp, inducers + 1)[:-1]
        bucket_starts = np.flatnonzero(arrays.run_start_mask(priorities))
        prev_min_lcp = self.last_rank.searchsorted(
            self.after_inducer[priorities[bucket_starts]]
        )
        min_lcp[bucket_starts] = np.minimum(
            prev_min_lcp, np.minimum.accumulate(lcp)[inducers[bucket_starts]]
        )
        self.after_inducer[priorities] = inducers + (head + 1)
        self.last_rank[lcp[:-1]] = np.arange(head, head + len(lcp) - 1)
        np.maximum.accumulate(self.last_rank, out=self.last_rank)
        return np.minimum(min_lcp + 1, self.depth)


def _sort_by_priority(
    priorities: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return both arrays sorted by (priority, index). Indices are chunk-relative and must be less than 2 ** 24."""
    packed_keys = np.sort(priorities.astype(np.int64) << 24 | indices)
    return packed_keys >> 24, packed_keys & 0xFFFFFF
