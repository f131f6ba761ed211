"""Compute minimum-cost edits that make turns alternate, using min-plus matrix products. Runs inside Spark tasks.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A four-state
automaton models this rule. A sequence of rows is represented as a *transition*: the minimum-cost edits for each pair
of start and end states. Composition is associative, so a run of n identical rows needs only log n cached squarings,
and the segments of a long conversation can be composed in separate tasks.

Cost ties go to the lexicographically smallest edit script. No script for a segment is a prefix of another script for
that segment, so composition needs only their ranks, not their text. Each product stores the state between its two
halves as a backpointer, and the script is reconstructed from these backpointers at the end.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

# A row is encoded as its role's initial or `OTHER_ROLE` (uppercase if its text is truncated), or as `UNUSABLE`.
OTHER_ROLE, UNUSABLE = "o", "x"

# An edit script uses two characters per edit: the initials of the operation and of the resulting role.
DELETION = "D-"
CLOSING_SCRIPTS = {
    START: "",
    AFTER_SYSTEM: "IuIa",
    AFTER_USER: "Ia",
    AFTER_ASSISTANT: "",
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; a truncated turn adds `truncated` unless it is deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                f"edits must cost at least 1, and a truncated turn at least 0: {self}"
            )


class Path(NamedTuple):
    """Minimum-cost path between two states. `order` ranks paths from the same state lexicographically by script."""

    cost: int
    order: int
    choice: int | str


@dataclass(frozen=True)
class Transition:
    """Best paths by (start, end) state. A path's `choice` is the state between the `halves`, or its script in a leaf."""

    paths: dict[tuple[int, int], Path]
    halves: tuple["Transition", "Transition"] | None = None
    _scripts: dict[tuple[int, int], str] = field(default_factory=dict)

    def then(self, other: "Transition") -> "Transition":
        candidates = (
            (start, end, left.cost + right.cost, (left.order, right.order), middle)
            for (start, middle), left in self.paths.items()
            for end in STATES
            if (right := other.paths.get((middle, end)))
        )
        return Transition(_select_best_paths(candidates), (self, other))

    def unroll(self, start: int, end: int) -> str:
        choice = self.paths[start, end].choice
        if self.halves and (start, end) not in self._scripts:
            self._scripts[start, end] = self.halves[0].unroll(
                start, choice
            ) + self.halves[1].unroll(choice, end)
        return self._scripts.get((start, end), choice)


def compose_transitions(transitions: Sequence[Transition]) -> Transition:
    middle = len(transitions) // 2
    return (
        compose_transitions(transitions[:middle]).then(
            compose_transitions(transitions[middle:])
        )
        if middle
        else transitions[0]
    )


class TransitionPowers:
    """Cache of transitions for 1, 2, 4, ... rows of each symbol, computed lazily by repeated squaring."""

    def __init__(self, costs: EditCosts) -> None:
        self.costs = costs
        self._powers: dict[str, list[Transition]] = {}

    def over(self, symbol_counts: Iterable[tuple[str, int]]) -> Transition:
        """Return the transition for a sequence of (symbol, count) pairs, merging adjacent runs of the same symbol."""
        factors = []
        for symbol, run in groupby(
            (pair for pair in symbol_counts if pair[1]), lambda pair: pair[0]
        ):
            run_length = sum(count for _, count in run)
            factors += [
                self._power(symbol, bit)
                for bit in range(run_length.bit_length())
                if run_length >> bit & 1
            ]
        return compose_transitions(factors)

    def closing(self) -> Transition:
        """Return the transition to `START` that holds the cost of completing a conversation from each state."""
        costs = {
            state: script.count("I") * self.costs.insert
            for state, script in CLOSING_SCRIPTS.items()
        }
        return Transition(
            {(state, START): Path(cost, 0, "") for state, cost in costs.items()}
        )

    def _power(self, symbol: str, exponent: int) -> Transition:
        if symbol not in self._powers:
            self._powers[symbol] = [
                Transition(_select_best_paths(self._ways_over(symbol)))
            ]
        powers = self._powers[symbol]
        while len(powers) <= exponent:
            powers.append(powers[-1].then(powers[-1]))
        return powers[exponent]

    def _ways_over(self, symbol: str) -> Iterator[tuple]:
        """Yield every edit of one row after up to two insertions. A third would cycle back to the state after the first."""
        truncation_penalty = self.costs.truncated * symbol.isupper()
        for start in STATES:
            state, prefix = start, ""
            for num_insertions in range(3):
                expected_role = "a" if state == AFTER_USER else "u"
                edits = [(DELETION, state, self.costs.delete)]
                if symbol != UNUSABLE:
                    edits.append(
                        (
                            f"R{expected_role}",
                            NEXT_STATE[state, expected_role],
                            self.costs.rerole + truncation_penalty,
                        )
                    )
                if (state, symbol.lower()) in NEXT_STATE:
                    edits.append(
                        (
                            f"K{symbol.lower()}",
                            NEXT_STATE[state, symbol.lower()],
                            truncation_penalty,
                        )
                    )
                for edit, end, cost in edits:
                    yield start, end, num_insertions * self.costs.insert + cost, prefix + edit, prefix + edit
                state = NEXT_STATE[state, expected_role]
                prefix = f"{prefix}I{expected_role}"


def _select_best_paths(candidates: Iterable[tuple]) -> dict[tuple[int, int], Path]:
    """Select the best (start, end, cost, sort_key, choice) candidate per state pair. Keys must sort in script order."""
    best = {}
    for start, end, cost, sort_key, choice in sorted(candidates):
        best.setdefault((start, end), (sort_key, cost, choice))
    ranked = enumerate(sorted(best.items(), key=lambda item: item[1][0]))
    return {
        states: Path(cost, rank, choice) for rank, (states, (_, cost, choice)) in ranked
    }
