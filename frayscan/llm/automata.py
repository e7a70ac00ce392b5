"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994).

The prefix tree of random strings becomes sparse within a few symbols, too early for the next-symbol test to detect a
fixed-length format. States must therefore also have compatible remaining-length distributions to be merged.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from math import log, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_SYMBOL = ""

# Smoothing pseudocount for a symbol never observed in a state, as a fraction of one observation.
_UNSEEN_PSEUDOCOUNT = 0.01


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton whose start state is 0.

    For each state, `moves` maps a symbol to (log probability, next state), and `unseen` holds the log probability of
    any other symbol.
    """

    moves: list[dict[str, tuple[float, int]]]
    unseen: list[float]

    def log_likelihood(
        self, symbols: Iterable[str], floor: float = float("-inf")
    ) -> float:
        """Return the log likelihood of `symbols` as a complete string, stopping early if it drops below `floor`."""
        total, state = 0.0, 0
        for symbol in (*symbols, END_SYMBOL):
            log_prob, state = self.moves[state].get(symbol) or (
                self.unseen[state],
                state,
            )
            if (total := total + log_prob) < floor:
                break
        return total


@dataclass(eq=False)
class _State:
    counts: Counter[str] = field(default_factory=Counter)
    lengths_left: Counter[int] = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


def infer_automata(samples: DataFrame, significance: float) -> dict[str, Automaton]:
    """Infer one automaton per `label` from the `symbols` column. The caller must limit row count and sequence length.

    Prefix tree edges are aggregated in Spark, and only the edge counts are collected to the driver for state merging.
    """
    terminated = F.concat("symbols", F.array(F.lit(END_SYMBOL)))
    edges = samples.select(
        "label", "symbols", F.posexplode(terminated).alias("depth", "symbol")
    )
    source, target = (
        F.xxhash64(F.slice("symbols", 1, F.col("depth") + offset)) for offset in (0, 1)
    )
    edge_counts = edges.groupBy(
        "label", "depth", source, "symbol", target, F.size("symbols")
    ).count()

    trees: dict[str, dict[int, _State]] = defaultdict(lambda: defaultdict(_State))
    for label, depth, parent, symbol, child, length, count in sorted(
        edge_counts.collect()
    ):
        trees[label][parent].counts[symbol] += count
        trees[label][parent].lengths_left[length - depth] += count
        if symbol != END_SYMBOL:
            trees[label][parent].children[symbol] = trees[label][child]
    return {
        label: _compile_automaton(_merge(next(iter(tree.values())), significance))
        for label, tree in trees.items()
    }


def _merge(root: _State, significance: float) -> list[_State]:
    """Run red-blue state merging on a prefix tree and return the red (retained) states.

    Each step merges the most frequent frontier state into the closest compatible red state, or promotes it to red if
    there is none.
    """
    red = {root: None}
    tolerance = sqrt(log(2 / significance) / 2)
    while frontier := [
        (state, symbol)
        for state in red
        for symbol, dst in state.children.items()
        if dst not in red
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.children[symbol]
        by_distance = sorted(
            red, key=lambda state: sum(_state_distances(state, candidate))
        )
        if target := next(
            (
                state
                for state in by_distance
                if _are_compatible(state, candidate, tolerance)
            ),
            None,
        ):
            parent.children[symbol] = target
            _merge_states(target, candidate)
        else:
            red[candidate] = None
    return list(red)


def _state_distances(a: _State, b: _State) -> tuple[float, float]:
    return _max_frequency_diff(a.counts, b.counts), _max_frequency_diff(
        a.lengths_left, b.lengths_left
    )


def _max_frequency_diff(a: Counter, b: Counter) -> float:
    """Return the maximum absolute difference in relative frequency across all outcomes."""
    n_a, n_b = a.total(), b.total()
    return max(
        abs(a[outcome] / n_a - b[outcome] / n_b) for outcome in a.keys() | b.keys()
    )


def _are_compatible(target: _State, candidate: _State, tolerance: float) -> bool:
    """Return whether both states, and their corresponding successors, are indistinguishable by Hoeffding's test."""
    stack = [(target, candidate)]
    while stack:
        a, b = stack.pop()
        bound = tolerance * (a.counts.total() ** -0.5 + b.counts.total() ** -0.5)
        if max(_state_distances(a, b)) > bound:
            return False
        # Skip transitions with too few observations for any difference to be significant.
        frequent = (
            symbol
            for symbol in b.children
            if symbol in a.children and b.counts[symbol] > tolerance**2
        )
        stack += [(a.children[symbol], b.children[symbol]) for symbol in frequent]
    return True


def _merge_states(target: _State, candidate: _State) -> None:
    stack = [(target, candidate)]
    while stack:
        a, b = stack.pop()
        a.counts.update(b.counts)
        a.lengths_left.update(b.lengths_left)
        for symbol, child in b.children.items():
            if a.children.setdefault(symbol, child) is not child:
                stack.append((a.children[symbol], child))


def _compile_automaton(states: Sequence[_State]) -> Automaton:
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    transitions = [
        {
            symbol: (
                log(count / state.counts.total()),
                state_ids[state.children.get(symbol, state)],
            )
            for symbol, count in state.counts.items()
        }
        for state in states
    ]
    return Automaton(
        transitions,
        [log(_UNSEEN_PSEUDOCOUNT / state.counts.total()) for state in states],
    )
