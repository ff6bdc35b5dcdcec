"""Lattice path sampling without replacement, using A* search on Gumbel-perturbed scores.

The top k paths by log-probability plus Gumbel noise form a sample without replacement (Kool,
van Hoof and Welling, 2019). A hypothesis is a set of paths, ranked by its maximum perturbed score.
That score can be sampled from the set's total probability alone, so the heuristic is exact and
noise is only sampled for the few hypotheses that the search opens.
"""

import heapq
import math
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

import numpy as np

from cartlake.llm.lattice import WORD_END, Lattice


class Rollout(NamedTuple):
    """A random path through each word of a text; word w uses ``edges[bounds[w]:bounds[w + 1]]``."""

    edges: np.ndarray
    bounds: np.ndarray

    def from_word(self, word: int) -> np.ndarray:
        """Return the edges from the start of ``word`` to the end of the text."""
        return self.edges[self.bounds[word] : self.bounds[-1]]


class Sample(NamedTuple):
    """A sampled path with its log-probability and log inclusion probability."""

    path: np.ndarray
    log_probability: float
    log_inclusion: float


class _Hypothesis(NamedTuple):
    """A set of paths sharing a sampled path's prefix before ``step``, which lies in ``word``.

    If ``turns`` is non-empty, the paths take one of those edges at ``step``. Otherwise they diverge
    from the sampled path at or after ``step``.
    """

    path: np.ndarray
    tails: np.ndarray  # Log-probability of the path suffix starting at each step.
    step: int
    word: int
    turns: Sequence[int] = ()


def sample_paths(
    lattice: Lattice, rollouts: Sequence[Rollout], seed: int
) -> list[Sample]:
    """Sample ``len(rollouts)`` distinct paths, or all paths if the lattice has fewer.

    The best path of a hypothesis is distributed like an ordinary random one, so each sample takes
    its suffix from a rollout. The inclusion probability is the probability of exceeding the best
    remaining perturbed score; dividing by it makes sums over the sample unbiased.
    """
    path = rollouts[0].from_word(0)
    if not len(path):
        return [Sample(path, 0.0, 0.0)]
    agenda = _Agenda(lattice, Random(seed))
    samples = []
    score, step, word = agenda.gumbel(), 0, 0
    branches = lattice.edges_from(lattice.sources[path[0]])
    while True:
        suffix_log_p = np.zeros(len(path) + 1)
        np.cumsum(lattice.log_probabilities[path[::-1]], out=suffix_log_p[-2::-1])
        samples.append((path, float(suffix_log_p[0])))
        agenda.split(
            _Hypothesis(path, suffix_log_p, step, word),
            branches,
            score,
            attains_ceiling=False,
        )
        if len(samples) == len(rollouts) or not agenda.heap:
            break
        score, (path, _, step, word, branches) = agenda.next_turn()
        suffix = rollouts[len(samples)].from_word(word + 1)
        path = np.concatenate([path[:step], agenda.finish_word(branches), suffix])
    threshold = -agenda.heap[0][0] if agenda.heap else -math.inf
    return [
        Sample(path, log_p, _gumbel_log_survival(log_p - threshold))
        for path, log_p in samples
    ]


class _Agenda:
    """Priority queue of open hypotheses, highest perturbed score first."""

    def __init__(self, lattice: Lattice, rng: Random):
        self.lattice, self.random = lattice, rng
        self.heap: list[tuple[float, float, _Hypothesis]] = []

    def gumbel(self) -> float:
        return -math.log(self.random.expovariate(1) or math.ulp(0))

    def split(
        self,
        parent: _Hypothesis,
        edges: Sequence[int],
        max_score: float,
        attains_ceiling: bool,
    ) -> None:
        """Split a hypothesis into paths diverging via one of ``edges`` and paths diverging later."""
        path, suffix_log_p, step, word, _ = parent
        current_edge, children = int(path[step]), []
        if branches := [edge for edge in edges if edge != current_edge]:
            log_p = np.logaddexp.reduce(self.lattice.log_probabilities[branches])
            children.append(
                (
                    suffix_log_p[0] - suffix_log_p[step] + log_p,
                    parent._replace(turns=branches),
                )
            )
        if suffix_log_p[step + 1] < 0:
            log_p = math.log(-math.expm1(suffix_log_p[step + 1]))
            word += int(self.lattice.targets[current_edge] == WORD_END)
            continuation = _Hypothesis(path, suffix_log_p, step + 1, word)
            children.append(
                (suffix_log_p[0] - suffix_log_p[step + 1] + log_p, continuation)
            )
        best = (
            max(children, key=lambda child: child[0] + self.gumbel())
            if attains_ceiling
            else None
        )
        for child in children:
            log_mass, hypothesis = child
            cost = (
                -max_score
                if child is best
                else np.logaddexp(-max_score, -log_mass - self.gumbel())
            )
            heapq.heappush(self.heap, (cost, self.random.random(), hypothesis))

    def next_turn(self) -> tuple[float, _Hypothesis]:
        """Expand hypotheses until the best one has a fixed branch point; return its score and it."""
        while True:
            cost, _, best = heapq.heappop(self.heap)
            if best.turns:
                return -cost, best
            edges = self.lattice.edges_from(self.lattice.sources[best.path[best.step]])
            self.split(best, edges, -cost, attains_ceiling=True)

    def finish_word(self, edges: Sequence[int]) -> list[int]:
        """Sample a path to the end of the word, starting with one of ``edges``."""
        path = []
        log_probabilities = self.lattice.log_probabilities
        while edges:
            path.append(
                max(edges, key=lambda edge: log_probabilities[edge] + self.gumbel())
            )
            edges = self.lattice.edges_from(self.lattice.targets[path[-1]])
        return path


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that ``margin`` plus Gumbel noise is positive."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
