"""Find word pairs at edit distance one by composing a minimal DFA with a one-edit transducer and then with itself."""

from collections.abc import Iterable, Iterator
from os.path import commonprefix

# Transducer states. Immediately after a deletion, the state is the deleted character instead.
_UNEDITED, _EDITED = None, ""

# A state of the composed automaton: (input DFA state, transducer state, output DFA state).
_State = tuple[int, str | None, int]

# An arc: (input character, output character or empty string, target state).
_Arc = tuple[str, str, _State]


class MinimalDFA:
    """A deterministic finite automaton in which no two states accept the same suffixes (Daciuk et al., 2000)."""

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = []
        self.is_final: list[bool] = []
        self._states: dict[tuple, int] = {}

    def _state(self, is_final: bool, arcs: dict[str, int]) -> int:
        state = self._states.setdefault((is_final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.is_final.append(is_final)
        return state

    def add(self, words: Iterable[str]) -> int:
        """Add the words and return an initial state that accepts exactly those words."""
        path, final_flags, previous_word = [{}], [False], ""

        def minimise_suffix(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._state(final_flags.pop(), path.pop())
                path[-1][previous_word[len(path) - 1]] = state

        for word in sorted(words):
            minimise_suffix(len(commonprefix((previous_word, word))))
            while len(path) <= len(word):
                path.append({})
                final_flags.append(False)
            final_flags[-1], previous_word = True, word
        minimise_suffix(0)
        return self._state(final_flags[0], path[0])


def _composed_arcs(dfa: MinimalDFA, state: _State) -> list[_Arc]:
    """Return the outgoing arcs of a composed state.

    The transducer only substitutes a later character or deletes the last of a run, so each word pair has one path.
    """
    in_state, edit_state, out_state = state
    in_arcs = dfa.arcs[in_state]
    out_arcs = dfa.arcs[out_state]
    if edit_state is not _UNEDITED:
        return [
            (char, char, (in_arcs[char], _EDITED, out_arcs[char]))
            for char in in_arcs
            if char in out_arcs and char != edit_state
        ]
    arcs = []
    for in_char, in_target in in_arcs.items():
        arcs.append((in_char, "", (in_target, in_char, out_state)))
        for out_char, out_target in out_arcs.items():
            if in_char <= out_char:
                arcs.append(
                    (
                        in_char,
                        out_char,
                        (
                            in_target,
                            _UNEDITED if in_char == out_char else _EDITED,
                            out_target,
                        ),
                    )
                )
    return arcs


def _is_accepting(dfa: MinimalDFA, state: _State) -> bool:
    in_state, edit_state, out_state = state
    return (
        edit_state is not _UNEDITED
        and dfa.is_final[in_state]
        and dfa.is_final[out_state]
    )


def _compose(dfa: MinimalDFA, initial: _State) -> dict[_State, list[_Arc]]:
    """Build the trimmed composition: the states and arcs on a path from `initial` to an accepting state."""
    trimmed = {}
    visited = set()
    stack = [(initial, None)]
    while stack:
        state, arcs = stack.pop()
        if arcs is not None:
            # The automaton is acyclic, so every target state has already been processed.
            if (
                live_arcs := [arc for arc in arcs if arc[2] in trimmed]
            ) or _is_accepting(dfa, state):
                trimmed[state] = live_arcs
        elif state not in visited:
            visited.add(state)
            arcs = _composed_arcs(dfa, state)
            stack.append((state, arcs))
            stack.extend((target, None) for _, _, target in arcs)
    return trimmed


def find_one_edit_pairs(
    dfa: MinimalDFA, in_state: int, out_state: int
) -> Iterator[tuple[str, str]]:
    """Yield word pairs one edit apart, with the first accepted from `in_state` and the second from `out_state`.

    An insertion is a deletion in reverse, so each pair is yielded once, with the longer word first or, for equal
    lengths, the lexicographically smaller one.
    """
    initial = (in_state, _UNEDITED, out_state)
    composed = _compose(dfa, initial)
    paths = [("", "", initial)] if composed else []
    while paths:
        word, variant, state = paths.pop()
        if _is_accepting(dfa, state):
            yield word, variant
        paths.extend(
            (word + in_char, variant + out_char, target)
            for in_char, out_char, target in composed[state]
        )
