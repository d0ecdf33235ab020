"""Plain Python versions of the operators' rules, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def overlap(docs: list[tuple], items: list[tuple], size: int = 13) -> dict:
    """doc_id -> (n_words, n_hit, n_items, items_sha256, contaminated)."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[i : i + size])].add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i : i + n])):
                    found |= owners
                    hit |= set(range(i, i + n))
        names = ",".join(sorted(map(str, found)))
        out[doc] = (len(w), len(hit), len(found), sha(names), bool(hit) and 20 * len(hit) >= len(w))
    return out


def _luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def identifiers(text: str | None) -> list[tuple]:
    """(kind, start, end) of personal data, by kind and then by start."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text or "") if ok(m)]


def credentials(text: str | None) -> list[tuple]:
    """(kind, start, end) of credentials, by start and then by kind."""
    assign = r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign, lambda m: len(m[2]) >= 8),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    found = [(m.start(), i, k, m.end()) for i, (k, p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m)]
    return [(k, start, end) for start, _, k, end in sorted(found)]


def listed(spans: list[tuple]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def neighbours(rows: list[tuple], every: int = 50, k: int = 5) -> list[tuple]:
    """(query_id, rank, vec_id, score) by comparing every query with every row."""
    whole = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (query, q) in enumerate(whole):
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for n, (i, v) in enumerate(whole) if n != at)
            out += [(query, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def unigrams(docs: list[tuple], training) -> dict:
    """doc_id -> (n_tokens, n_known, train_tokens, base_score)."""
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(UPPER)), None]
    counts = Counter(w for d, t in docs if training(d) for w in tokens(t))
    total, size = sum(counts.values()), len(counts)
    out = {}
    for doc, text in docs:
        w = tokens(text)
        score = math.fsum(math.log10((counts[x] + 0.5) / (total + 0.5 * (size + 1))) for x in w)
        out[doc] = (len(w), sum(counts[x] > 0 for x in w), total, score)
    return out


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], bits: int = 3) -> dict[int, int]:
    """Smallest id that each id reaches by links of at most ``bits`` bits."""
    members = defaultdict(list)
    for doc, p in prints.items():
        members[p].append(doc)
    parent = {p: p for p in members}

    def root(p: int) -> int:
        while parent[p] != p:
            p = parent[p]
        return p

    distinct = list(members)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= bits:
                parent[root(a)] = root(b)
    lowest = defaultdict(list)
    for p, docs in members.items():
        lowest[root(p)] += docs
    return {doc: min(lowest[root(p)]) for doc, p in prints.items()}


def fold(doc: int) -> int:
    return zlib.crc32(str(doc).encode()) % 5
