"""Comparison of the lines of one bucket against all pairs. Lines are made up."""

import random
from itertools import combinations

import pytest

from fiscalflow.llm import line_dedup as L


def grouped(n, links):
    group = list(range(n))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    return {frozenset(i for i in range(n) if group[i] == g) for g in group}


def varied(letters, seed):
    """Lines of one template with few to many letters changed, and short ones."""
    rng = random.Random(seed)
    template = rng.choices(letters, k=150)
    lines = ["".join(rng.choice(letters) if rng.random() < share else c for c in template) for share in (0.0, 0.005, 0.01, 0.02, 0.1) for _ in range(8)]
    return [*lines, letters[0], letters[:2], letters[0] * 30, lines[0]]


@pytest.mark.parametrize("letters", ["abcdefgh ", "abc é€œ😀", "".join(map(chr, range(0x4E00, 0x4E00 + 400)))])
@pytest.mark.parametrize("table", [0, 512])
def test_links_join_what_all_pairs_would(monkeypatch, letters, table):
    monkeypatch.setattr(L, "TABLE", table)
    monkeypatch.setattr(L, "AT_ONCE_CELLS", 5000)
    for seed in range(5):
        lines = varied(letters, seed)
        sets = [{(x + "\n" * 7)[i : i + 8] for i in range(len(x))} for x in lines]
        want = [(a, b) for a, b in combinations(range(len(lines)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
        found = L.alike_links(lines, [0] * len(lines))
        assert want and len(found) < len(lines) and grouped(len(lines), found) == grouped(len(lines), want)
        parts = [i % 2 for i in range(len(lines))]
        between = [(a, b) for a, b in want if parts[a] != parts[b]]
        assert grouped(len(lines), L.alike_links(lines, parts)) == grouped(len(lines), between)
