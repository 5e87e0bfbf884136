"""A plain restatement of the tree of conversation beginnings."""

from __future__ import annotations

import hashlib
from collections import defaultdict


def prefix_tree(conversations: dict[int, list[tuple[str, str]]]) -> set:
    """Rows as the tree returns them, from turns (role, text) by conversation."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])

    def row(node):
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        return (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return {row(node) for node in members}
