"""Plain restatements, one text at a time, of what the operations return."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_lines(docs: list[tuple[int, str | None]], least_docs: int = 3, least: int = 20) -> dict:
    holders = defaultdict(set)
    keys = {}
    for doc, text in docs:
        keys[doc] = [lower(line.strip(SPACE)) for line in (text or "").split("\n")]
        for key in keys[doc]:
            if len(key) >= least:
                holders[key].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x, k in zip(lines, keys[doc], strict=True)
                if len(holders.get(k, ())) < least_docs or max(holders[k]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def near_groups(docs: list[tuple[int, str | None]], width: int, percent: int = 80) -> dict:
    sets = {d: shingles(t, width) for d, t in docs}
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    holders = defaultdict(list)
    for d, own in sets.items():
        for s in own:
            holders[s].append(d)
    for d, own in sets.items():
        common = Counter(e for s in own for e in holders[s] if e < d)
        for e, n in common.items():
            if 100 * n >= percent * len(own | sets[e]):
                a, b = sorted((root(d), root(e)))
                group[b] = a
    return {d: (len(sets[d]), root(d)) for d in sets}


def benchmark_hits(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], window: int = 13) -> dict:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(lower(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        width = min(window, len(words))
        for i in range(len(words) - width + 1 if width else 0):
            windows[tuple(words[i:i + width])].add(str(item))
    widths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if items_ := windows.get(tuple(words[i:i + width])):
                    hit |= set(range(i, i + width))
                    found |= items_
        out[doc] = (len(words), len(hit), sorted(found))
    return out
