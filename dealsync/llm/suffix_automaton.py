"""Build the suffix automaton of a reference text and greedily parse many texts against it."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dealsync.llm.buffers import Texts, expand_counts

# Texts are split into lanes of this length for vectorized parsing; the results are then merged.
LANE_BYTES = 1024


@dataclass(frozen=True)
class Lanes:
    """Texts split into lanes, longest first; ``steps[i]`` holds byte ``i`` of each lane that has one.

    ``seams`` lists the lanes that continue another lane, in text order, as tuples of
    (previous lane index, lane index, lane bytes).
    """

    n_texts: int
    owners: np.ndarray
    steps: list[np.ndarray]
    seams: list[tuple[int, int, memoryview]]

    @classmethod
    def of(cls, texts: Texts) -> "Lanes":
        """Split the texts into lanes that cover every byte."""
        text_idx, position = expand_counts(-(-np.diff(texts.offsets) // LANE_BYTES))
        starts = texts.offsets[text_idx] + position * LANE_BYTES
        lengths = np.minimum(texts.offsets[text_idx + 1] - starts, LANE_BYTES)
        order = np.argsort(-lengths, kind="stable")
        padded = np.concatenate([texts.data, np.zeros(LANE_BYTES, np.uint8)])
        grid = np.ascontiguousarray(
            sliding_window_view(padded, LANE_BYTES)[starts[order]].T
        )
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        steps = [row[:n_lanes] for row, n_lanes in zip(grid, active_counts)]
        lane_idx = np.argsort(order)
        data = memoryview(padded)
        continued = np.flatnonzero(position)
        bounds = np.stack(
            [
                lane_idx[continued - 1],
                lane_idx[continued],
                starts[continued],
                lengths[continued],
            ],
            axis=1,
        )
        seams = [
            (prev_lane, lane, data[start : start + n])
            for prev_lane, lane, start, n in bounds.tolist()
        ]
        return cls(len(texts.offsets) - 1, text_idx[order], steps, seams)


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton whose paths from state 0 correspond to the substrings of a text.

    Stored as an edge list with at most ``3 * n_bytes`` edges.
    """

    n_bytes: int
    n_states: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton online, one byte at a time (Blumer et al., 1985)."""
        edges: list[dict[int, int]] = [{}]
        links, depths, last = [-1], [0], 0

        def add_state(out_edges: dict[int, int], link: int, depth: int) -> int:
            edges.append(out_edges)
            links.append(link)
            depths.append(depth)
            return len(edges) - 1

        for symbol in text:
            state, last = last, add_state({}, 0, depths[last] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = links[state]
            if state < 0:
                continue
            links[last] = target = edges[state][symbol]
            if depths[target] > depths[state] + 1:
                clone = add_state(dict(edges[target]), links[target], depths[state] + 1)
                links[last] = links[target] = clone
                while state >= 0 and edges[state].get(symbol) == target:
                    edges[state][symbol] = clone
                    state = links[state]

        edge_list = [
            (state, *edge)
            for state, out_edges in enumerate(edges)
            for edge in out_edges.items()
        ]
        sources, symbols, targets = np.array(edge_list, np.int32).reshape(-1, 3).T
        return cls(
            len(text),
            len(edges),
            sources.copy(),
            symbols.astype(np.uint8),
            targets.copy(),
        )

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in each text's longest-match parse. An unknown byte is one phrase."""
        byte_to_column, transitions, dead_state = self._moves()
        states = np.full(len(lanes.owners), dead_state, np.int32)
        phrase_counts = np.zeros(len(lanes.owners), np.int32)
        for symbols in lanes.steps:
            entries = transitions.take(
                states[: len(symbols)] + byte_to_column.take(symbols)
            )
            phrase_counts[: len(symbols)] += entries & 1
            states[: len(symbols)] = entries >> 1
        _fix_lane_boundaries(
            lanes,
            *map(memoryview, (byte_to_column, transitions, states, phrase_counts)),
            dead_state
        )
        return np.bincount(lanes.owners, phrase_counts, lanes.n_texts)

    def _moves(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build the transition table. A missing edge starts a new phrase, flagged by the low bit.

        States are identified by their row offset. An extra dead state at the end has no edges.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols, minlength=256))
        width = len(alphabet) + 1
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[alphabet] = np.arange(1, width)
        dead_state = self.n_states * width
        restart_states = np.full(width, dead_state, np.int32)
        from_root = self.sources == 0
        restart_states[byte_to_column[self.symbols[from_root]]] = (
            self.targets[from_root] * width
        )
        transitions = np.tile(2 * restart_states + 1, self.n_states + 1)
        transitions[self.sources * width + byte_to_column[self.symbols]] = (
            2 * self.targets * width
        )
        return byte_to_column, transitions, dead_state


def _fix_lane_boundaries(
    lanes: Lanes,
    byte_to_column: memoryview,
    transitions: memoryview,
    end_states: memoryview,
    phrase_counts: memoryview,
    initial_state: int,
) -> None:
    """Correct continuation lanes, which were parsed as if they started a new phrase.

    Each is reparsed from the previous lane's end state. The two parses usually converge within a
    few phrases and are identical from then on.
    """
    for prev_lane, lane, symbols in lanes.seams:
        actual_state = end_states[prev_lane]
        assumed_state = initial_state
        for symbol in symbols:
            if actual_state == assumed_state:
                break
            actual_entry = transitions[actual_state + byte_to_column[symbol]]
            assumed_entry = transitions[assumed_state + byte_to_column[symbol]]
            phrase_counts[lane] += (actual_entry & 1) - (assumed_entry & 1)
            actual_state = actual_entry >> 1
            assumed_state = assumed_entry >> 1
        else:
            end_states[lane] = actual_state
