"""Find the minimum-cost edits that put turns in a valid order, using integer-encoded weights.

Each edit sequence is encoded as one big integer, its weight. The high digits hold the cost. The low
digits hold the audit string: one octal digit per edit initial, assigned in alphabetical order and
right-padded with zeros to a fixed width. Weights therefore compare by cost and then by audit, with
a prefix sorting before its extensions, so the shortest-path recurrence over (row, state) needs no
tie-breaking rules or backpointers.

Rows are encoded as a *shape* with one letter each: the role's initial ``s``, ``u`` or ``a``, ``o``
for any other role, uppercase if the text is truncated, and ``x`` for a row that must be deleted.
"""

from collections.abc import Iterator
from functools import lru_cache

# The state is the last role of the valid prefix; FINAL_STATE stands for any valid conversation end.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
FINAL_STATE = len(STATES)
OTHER_ROLE, DOOMED = "o", "x"

# Costs of Delete, Insert, Keep and Reassign role, plus the penalty for retaining a truncated row.
EDIT_COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3

# Radix of the low-order rank digit in the weights returned by ``crossings``.
NUM_RANKS = len(STATES) * (len(STATES) + 1)

_EDIT_TO_DIGIT = {letter: digit for digit, letter in enumerate(sorted(EDIT_COSTS), 1)}
_DIGIT_TO_EDIT = str.maketrans(
    {"0": None} | {str(digit): letter for letter, digit in _EDIT_TO_DIGIT.items()}
)
# A third consecutive insertion would only return to the state reached after the first.
_MAX_INSERTS = 2


@lru_cache(maxsize=4096)
def cheapest_edits(shape: str, entry: int = NOTHING, goal: int = FINAL_STATE) -> dict:
    """Return the ``cost``, ``audit`` and ``turns`` of the cheapest edits from ``entry`` to ``goal``.

    Each turn has a ``source`` row index (``None`` if inserted) and a ``role`` (``None`` if
    unchanged).
    """
    cost, audit = _decode_weight(_compute_min_weights(shape, goal)[entry], shape)
    return {
        "cost": cost,
        "audit": audit,
        "turns": list(_apply_edits(shape, entry, audit)),
    }


def crossings(shape: str) -> list[dict]:
    """Return the best transition over the rows from each ``entry`` state to each reachable ``goal``.

    Paths from the same entry to different goals diverge within these rows, regardless of what
    follows. The audit digits of a ``weight`` can therefore be compressed to a single rank digit
    without affecting any comparison.
    """
    transitions = [
        (entry, *reversed(_decode_weight(weight, shape)), goal)
        for goal in (*STATES, FINAL_STATE)
        for entry, weight in _compute_min_weights(shape, goal).items()
    ]
    return [
        {
            "entry": entry,
            "goal": goal,
            "weight": cost * NUM_RANKS + rank,
            "turns": _count_output_turns(audit),
        }
        for rank, (entry, audit, cost, goal) in enumerate(sorted(transitions))
    ]


def _count_output_turns(audit: str) -> int:
    return len(audit) - audit.count("D")


def _audit_bit_width(shape: str) -> int:
    return 3 * ((_MAX_INSERTS + 1) * len(shape) + _MAX_INSERTS)


def _decode_weight(weight: int, shape: str) -> tuple[int, str]:
    cost, digits = divmod(weight, 1 << _audit_bit_width(shape))
    return cost, f"{digits:o}".translate(_DIGIT_TO_EDIT)


def _next_expected_state(state: int) -> int:
    """Return the state after the only role that can be inserted or assigned next."""
    return ASSISTANT if state == USER else USER


def _state_after_keep(state: int, row_code: str) -> int | None:
    next_state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(row_code.lower())
    return (
        next_state
        if next_state == _next_expected_state(state)
        or (state, next_state) == (NOTHING, SYSTEM)
        else None
    )


def _compute_min_weights(shape: str, goal: int) -> dict[int, int]:
    """Compute the minimum weight from each state that can reach ``goal``, by backward dynamic programming."""
    audit_bits = _audit_bit_width(shape)
    audit_mask = (1 << audit_bits) - 1

    def prepend_edit(edit: str, suffix_weight: int, penalty: int = 0) -> int:
        cost = (suffix_weight >> audit_bits) + EDIT_COSTS[edit] + penalty
        return (
            cost << audit_bits
            | _EDIT_TO_DIGIT[edit] << (audit_bits - 3)
            | (suffix_weight & audit_mask) >> 3
        )

    def min_by_state(candidates: list[tuple[int, int]]) -> dict[int, int]:
        return dict(sorted(candidates, reverse=True))

    def relax_insertions(best: dict[int, int]) -> dict[int, int]:
        for _ in range(_MAX_INSERTS):
            insertions = [
                (s, prepend_edit("I", best[_next_expected_state(s)]))
                for s in STATES
                if _next_expected_state(s) in best
            ]
            best = min_by_state([*best.items(), *insertions])
        return best

    best = (
        relax_insertions({NOTHING: 0, ASSISTANT: 0})
        if goal == FINAL_STATE
        else {goal: 0}
    )
    for row_code in reversed(shape):
        candidates = [
            (state, prepend_edit("D", suffix_weight))
            for state, suffix_weight in best.items()
        ]
        if row_code != DOOMED:
            candidates += [
                (
                    state,
                    prepend_edit(
                        edit, best[next_state], TRUNCATED_COST * row_code.isupper()
                    ),
                )
                for state in STATES
                for edit, next_state in (
                    ("K", _state_after_keep(state, row_code)),
                    ("R", _next_expected_state(state)),
                )
                if next_state in best
            ]
        best = relax_insertions(min_by_state(candidates))
    return best


def _apply_edits(shape: str, state: int, audit: str) -> Iterator[dict]:
    row_indices = iter(range(len(shape)))
    for edit in audit:
        source = None if edit == "I" else next(row_indices)
        if edit == "K":
            state = _state_after_keep(state, shape[source])
            yield {"source": source, "role": None}
        elif edit != "D":
            state = _next_expected_state(state)
            yield {"source": source, "role": "user" if state == USER else "assistant"}
