"""Segment a character stream into vocabulary pieces with a streaming Viterbi search."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from math import inf
from sys import intern

# The last step of a path: [end position, piece, cumulative score, backpointer].
Step = list

_MAX_TRANSITIONS = 1 << 19


class StreamingViterbi:
    """Viterbi search for a unigram model, which finds the path with the highest total score.

    A piece has at most `width` characters, so only the best paths to the last `width` positions can
    still be extended. Once their backpointers converge on one boundary, no later character can
    change the pieces before it, so they are emitted and released. An out-of-vocabulary character
    becomes its own piece, with `unknown_score`.
    """

    def __init__(self, scores: Mapping[str, float], unknown_score: float = 0.0):
        self.width = max(map(len, scores), default=1)
        self._scores = scores
        self._unknown_score = unknown_score
        # Map each piece prefix to the pieces that are suffixes of it, longest first.
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        self._endings = {
            prefix: tuple(
                intern(suffix)
                for suffix in _iter_suffixes(prefix)
                if suffix in scores or len(suffix) == 1
            )
            for prefix in prefixes
        }

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path incrementally as the input is consumed."""
        candidates_by_prefix = self._endings
        extend = self._extend
        width = self.width
        window: list[Step] = [[0, "", 0.0, None]]
        prefix = ""
        for position, character in enumerate(characters, 1):
            prefix += character
            while prefix and prefix not in candidates_by_prefix:
                prefix = prefix[1:]
            window.append(
                extend(
                    window,
                    position,
                    candidates_by_prefix[prefix] if prefix else character,
                )
            )
            if position % width == 0:
                # No later piece can start before the current prefix, so drop the older steps.
                del window[: -len(prefix) - 1]
                yield from _commit(_find_common_ancestor(window))
        yield from _commit(window[-1])

    def _extend(
        self, window: list[Step], position: int, candidates: Iterable[str]
    ) -> Step:
        """Return the highest-scoring step to `position`, breaking ties by longest piece."""
        best = None
        for piece in candidates:
            previous = window[-len(piece)]
            score = previous[2] + self._scores.get(piece, self._unknown_score)
            if best is None or score > best[2]:
                best = [position, piece, score, previous]
        return best


class MergeOrderViterbi(StreamingViterbi):
    """Viterbi search for a BPE model, whose scores are merge priorities and are not additive.

    A path is the BPE encoding if and only if re-encoding each pair of adjacent pieces leaves the
    pair unchanged. Transition weights are therefore 0 or minus infinity, and exactly one path
    reaches each position.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._transitions: dict[str, dict[str, bool]] = defaultdict(dict)
        self._learned = 0

    def _extend(
        self, window: list[Step], position: int, candidates: Iterable[str]
    ) -> Step:
        for piece in candidates:
            previous = window[-len(piece)]
            # The last candidate, a single character, needs no check: every position is reachable.
            is_valid = len(piece) == 1 or self._transitions[piece].get(previous[1])
            if is_valid or is_valid is None and self._learn(previous[1], piece):
                return [position, piece, 0.0, previous]

    def _learn(self, left: str, right: str) -> bool:
        self._learned += 1
        if self._learned % _MAX_TRANSITIONS == 0:
            self._transitions.clear()
        return self._transitions[right].setdefault(
            left, self._survives_merging(left, right)
        )

    def _survives_merging(self, left: str, right: str) -> bool:
        symbols = list(left + right)
        get_score = self._scores.get
        while scores := [get_score(a + b, -inf) for a, b in zip(symbols, symbols[1:])]:
            if (best_score := max(scores)) == -inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([left, right] if left else [right])


def _iter_suffixes(text: str) -> Iterator[str]:
    return (text[start:] for start in range(len(text)))


def _find_common_ancestor(steps: list[Step]) -> Step:
    """Return the latest step shared by the paths to all of `steps`."""
    heads = {step[0]: step for step in steps}
    while len(heads) > 1:
        previous = heads.pop(max(heads))[3]
        heads[previous[0]] = previous
    return heads.popitem()[1]


def _commit(last_step: Step) -> list[str]:
    """Return the pieces from the previous commit to `last_step`, and make it the new root."""
    pieces, step = [], last_step
    while step[3] is not None:
        pieces.append(step[1])
        step = step[3]
    last_step[3] = None
    return pieces[::-1]
