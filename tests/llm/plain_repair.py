"""Pure-Python, row-by-row reference implementation of conversation repair."""

import hashlib
import re
from itertools import pairwise

VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def find_turn_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((violation for violation, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns. Each step keeps only the best candidate per last role."""

    def encode_roles(repaired: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in repaired)

    def expand_with_insertions(candidates: list[tuple]) -> list[tuple]:
        for _ in range(3):
            extended = [
                (c + 2, f"{a}I", (*r, (role, "")))
                for c, a, r in candidates
                for role in ("user", "assistant")
            ]
            candidates = [
                candidate
                for candidate in {*candidates, *extended}
                if VALID_PREFIX_PATTERN.fullmatch(encode_roles(candidate[2]))
            ]
        return candidates

    candidates = [(0, "", ())]
    for (role, text), violation in zip(turns, find_turn_violations(turns), strict=True):
        edits = [(3, "D", ())]
        if violation in (None, "truncated"):
            role_edits = [(0, "K", role), (2, "R", "user"), (2, "R", "assistant")]
            edits += [
                (cost + bool(violation), edit, ((new_role, text),))
                for cost, edit, new_role in role_edits
            ]
        extended = [
            (c + cost, a + edit, r + added)
            for c, a, r in expand_with_insertions(candidates)
            for cost, edit, added in edits
        ]
        valid = (
            candidate
            for candidate in sorted(extended, reverse=True)
            if VALID_PREFIX_PATTERN.fullmatch(encode_roles(candidate[2]))
        )
        candidates = list(
            {encode_roles(candidate[2])[-1:]: candidate for candidate in valid}.values()
        )
    return min(
        candidate
        for candidate in expand_with_insertions(candidates)
        if VALID_ROLES_PATTERN.fullmatch(encode_roles(candidate[2]))
    )


def reference_repair_report(rows: list[tuple]) -> tuple:
    """Return the gap, violation and invalid transition counts, cost, audit and hash for one conversation's (turn, role, text) rows."""
    sorted_rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    turns = [row[2:] for row in sorted_rows]
    turn_numbers = {turn for turn, *_ in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_violations(turns).count, ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
