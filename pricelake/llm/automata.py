"""Compile regular expressions into minimal deterministic finite automata (DFAs) over UTF-8 bytes.

Patterns are converted to a Glushkov position automaton, determinised by subset construction, and
minimised with Moore's algorithm, which merges equivalent states.
"""

import functools
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# Separator for concatenated texts. This byte never occurs in UTF-8, and no pattern matches it.
BARRIER = 0xFF

_ASCII = frozenset(range(0x80))
_LEAD_BYTES = range(0xC2, 0xF5)
_CONTINUATION_BYTES = range(0x80, 0xC0)
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_WORD: rb"\w",
}
_LANE_BYTES = 256


class _Fragment(NamedTuple):
    """Whether a subpattern matches the empty string, and its first and last position bitmasks."""

    optional: bool
    first: int
    last: int


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        lowest_bit = mask & -mask
        yield lowest_bit.bit_length() - 1
        mask ^= lowest_bit


def _union_fragments(left: _Fragment, right: _Fragment) -> _Fragment:
    return _Fragment(*(a | b for a, b in zip(left, right, strict=True)))


class _PositionAutomaton:
    """Glushkov automaton that stores each position's allowed bytes and follow-set bitmask."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.bytes_at: list[frozenset[int]] = []
        self.follow: list[int] = []

    def pattern(self, regex: str) -> _Fragment:
        parsed = syntax.parse(regex)
        return self._sequence(parsed, parsed.state.flags)

    def _sequence(self, nodes: Iterable, flags: int) -> _Fragment:
        return self._chain(
            [self._node(opcode, value, flags) for opcode, value in nodes]
        )

    def _node(self, opcode, value, flags: int) -> _Fragment:
        match opcode:
            case syntax.LITERAL if value not in _ASCII:
                return self._chain(
                    [self._position([byte]) for byte in chr(value).encode()]
                )
            case syntax.LITERAL:
                return self._character([(opcode, value)], flags)
            case syntax.NOT_LITERAL:
                return self._character(
                    [(syntax.NEGATE, None), (syntax.LITERAL, value)], flags
                )
            case syntax.IN:
                return self._character(value, flags)
            case syntax.BRANCH:
                return functools.reduce(
                    _union_fragments,
                    (self._sequence(branch, flags) for branch in value[1]),
                )
            case syntax.SUBPATTERN:
                _, added_flags, removed_flags, nodes = value
                return self._sequence(nodes, (flags | added_flags) & ~removed_flags)
            case syntax.MAX_REPEAT:
                return self._repeat(*value, flags)
        raise ValueError(f"A rule cannot use {opcode}")

    def _character(self, items: Sequence, flags: int) -> _Fragment:
        charset = set()
        for opcode, value in items:
            if opcode is syntax.LITERAL:
                charset.add(value)
            elif opcode is syntax.RANGE:
                charset.update(range(value[0], value[1] + 1))
            elif opcode is syntax.CATEGORY and value in _CATEGORIES:
                charset.update(b"".join(re.findall(_CATEGORIES[value], bytes(_ASCII))))
            elif opcode is not syntax.NEGATE:
                raise ValueError(f"A rule cannot use {value}")
        if not charset <= _ASCII:
            raise ValueError("A rule's character classes can list only ASCII")
        if flags & re.IGNORECASE:
            charset.update(bytes(charset).swapcase())
        if items[0][0] is not syntax.NEGATE:
            return self._position(charset)
        multibyte = [
            self._position(_LEAD_BYTES),
            self._loop(self._position(_CONTINUATION_BYTES)),
        ]
        return _union_fragments(
            self._position(_ASCII - charset), self._chain(multibyte)
        )

    def _repeat(
        self, min_count: int, max_count: int, nodes: Iterable, flags: int
    ) -> _Fragment:
        unbounded = max_count is syntax.MAXREPEAT
        copies = [
            self._sequence(nodes, flags)
            for _ in range(max(min_count, 1) if unbounded else max_count)
        ]
        if unbounded:
            self._loop(copies[-1])
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:]
        ]
        return self._chain(copies)

    def _position(self, allowed_bytes: Iterable[int]) -> _Fragment:
        bit = 1 << len(self.follow)
        self.bytes_at.append(frozenset(allowed_bytes))
        self.follow.append(0)
        return _Fragment(False, bit, bit)

    def _link(self, last_mask: int, first_mask: int) -> None:
        for position in _iter_set_bits(last_mask):
            self.follow[position] |= first_mask

    def _loop(self, fragment: _Fragment) -> _Fragment:
        self._link(fragment.last, fragment.first)
        return fragment

    def _chain(self, fragments: Sequence[_Fragment]) -> _Fragment:
        combined = _Fragment(True, 0, 0)
        for fragment in reversed(fragments) if self.backwards else fragments:
            self._link(combined.last, fragment.first)
            combined = _Fragment(
                combined.optional and fragment.optional,
                combined.first | (fragment.first if combined.optional else 0),
                fragment.last | (combined.last if fragment.optional else 0),
            )
        return combined


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0 and transitions given by `moves[state, byte_class[byte]]`.

    Bit `i` of `accepts[state]` is set if `state` is an accepting state for pattern `i`.
    """

    byte_class: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    def accepted_after(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, a bitmask of the patterns with a match ending at that byte.

        The input is split into lanes that run speculatively, in lockstep, from the start state.
        A lane that actually begins in another state is rescanned from that state until the two
        runs converge, which takes a byte or two on typical text.
        """
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=BARRIER)
        classes = self.byte_class.take(padded)
        steps = classes.reshape(-1, _LANE_BYTES).T
        traces = np.empty(steps.shape, np.int32)
        states = np.zeros(steps.shape[1], np.int32)
        for trace, step in zip(traces, steps, strict=True):
            states = self.moves.take(
                states * self.moves.shape[1] + step, out=trace, mode="clip"
            )
        trace = np.ascontiguousarray(traces.T).ravel()

        transitions = memoryview(self.moves)
        class_view = memoryview(classes)
        trace_view = memoryview(trace)
        for pos in ((np.flatnonzero(states[:-1]) + 1) * _LANE_BYTES).tolist():
            while (
                pos < len(trace_view)
                and (state := transitions[trace_view[pos - 1], class_view[pos]])
                != trace_view[pos]
            ):
                trace_view[pos] = state
                pos += 1
        return self.accepts.take(trace[: len(data)])

    @functools.cached_property
    def _dead_state(self) -> int:
        """The state from which no accepting state is reachable."""
        return int(self.moves[0, self.byte_class[BARRIER]])

    def longest_match(self, data: bytes, start: int, stop: int) -> int:
        """Return the end offset of the longest match at `start`, or `start` if there is none.

        The automaton must be anchored.
        """
        transitions, classes, accepts = map(
            memoryview, (self.moves, self.byte_class, self.accepts)
        )
        state = 0
        end = start
        dead_state = self._dead_state
        for pos in range(start, stop):
            state = transitions[state, classes[data[pos]]]
            if accepts[state]:
                end = pos + 1
            elif state == dead_state:
                break
        return end

    def match_starts(self, data: bytes, ends: Sequence[int]) -> list[int]:
        """Return the start offsets of matches, given their sorted end offsets.

        The automaton must search backwards. Each scan stops when it returns to the start state,
        so that no byte is read twice.
        """
        transitions, classes, accepts = map(
            memoryview, (self.moves, self.byte_class, self.accepts)
        )
        starts, pos = [], len(data)
        for end in reversed(ends):
            if end > pos:
                continue
            state = 0
            for pos in range(end - 1, -1, -1):
                state = transitions[state, classes[data[pos]]]
                if accepts[state]:
                    starts.append(pos)
                elif state == 0:
                    break
        return starts[::-1]


def _factorize(keys: Iterable) -> tuple[np.ndarray, list]:
    """Return an integer code per key and the distinct keys, in order of first appearance."""
    codes = {}
    return np.array([codes.setdefault(key, len(codes)) for key in keys], np.int32), [
        *codes
    ]


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    groups, group_keys = _factorize(accepts.tolist())
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        groups, refined_keys = _factorize(
            signature.tobytes() for signature in signatures
        )
        if len(refined_keys) == len(group_keys):
            _, representatives = np.unique(groups, return_index=True)
            return groups[transitions[representatives]], accepts[representatives]
        group_keys = refined_keys


def compile_patterns(
    patterns: Sequence[str],
    anchored: bool = False,
    backwards: bool = False,
    max_states: int = 200_000,
) -> Automaton:
    """Compile up to 64 patterns into one DFA, which matches at any offset unless `anchored`.

    Supports literals, character classes, groups, alternation, greedy quantifiers and the `i` flag.
    Character classes and case folding use ASCII semantics. Other syntax raises a ValueError.
    """
    if len(patterns) > 64:
        raise ValueError("One automaton takes at most 64 patterns")
    nfa = _PositionAutomaton(backwards)
    fragments = [nfa.pattern(pattern) for pattern in patterns]
    if not anchored and any(fragment.optional for fragment in fragments):
        raise ValueError("A pattern that matches the empty text would match everywhere")
    byte_class, class_masks = _factorize(
        sum(
            1 << pos
            for pos, allowed_bytes in enumerate(nfa.bytes_at)
            if byte in allowed_bytes
        )
        for byte in range(256)
    )

    # A DFA state is a pair of bitmasks: the possible next positions and the patterns just matched.
    first_mask = sum(fragment.first for fragment in fragments)
    states = [(first_mask, 0)]
    state_ids = {(first_mask, 0): 0}

    @functools.cache
    def get_or_add_state(matched: int) -> int:
        next_mask = 0 if anchored else first_mask
        for position in _iter_set_bits(matched):
            next_mask |= nfa.follow[position]
        state = next_mask, sum(
            1 << i for i, fragment in enumerate(fragments) if fragment.last & matched
        )
        if state not in state_ids:
            state_ids[state] = len(states)
            states.append(state)
        return state_ids[state]

    transitions = []
    while len(transitions) < len(states):
        if len(states) > max_states:
            raise ValueError(
                f"Over {max_states} states are needed; use fewer counted repeats"
            )
        next_mask, _ = states[len(transitions)]
        transitions.append(
            [get_or_add_state(next_mask & class_mask) for class_mask in class_masks]
        )
    accepts = np.array(
        [mask for _, mask in states], np.min_scalar_type((1 << len(patterns)) - 1)
    )
    return Automaton(
        byte_class.astype(np.uint8),
        *_minimise_dfa(np.array(transitions, np.int32), accepts),
    )
