"""The trie of conversation beginnings, built node by node."""

from __future__ import annotations

import collections
import hashlib
import re


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes over conversations given as lists of (role, text), as rows of the distributed trie."""
    nodes = collections.defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            nodes[tuple(talks[c][:d])].append((c, len(talks[c]) == d))
    children = collections.Counter(p[:-1] for p in nodes if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, members in nodes.items():
        again = (len(members) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += again
    digest = lambda p: hashlib.sha256(",".join(str(c) for c, last in nodes[p] if last).encode()).hexdigest()
    return {(nodes[p][0][0], len(p), nodes[p[:-1]][0][0] if p else None, len(nodes[p]), children[p], leaves[p], saved[p], digest(p)) for p in nodes}
