"""Plain-Python definitions of what the corpus operators return, for comparison."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, isfinite

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def digest(data: bytes | str) -> str:
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def word_counts(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = WORD.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated), failed


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_only_digits(m[0])) <= 19 and _luhn(_only_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_only_digits(m[0])) <= 15),
}
SECRET = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def spans(text: str | None, kinds: dict) -> tuple[list[int], str]:
    """Number of spans of each kind, and the digest of all of them."""
    found = []
    for order, (kind, (pattern, valid)) in enumerate(kinds.items()):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text or "") if valid(m)]
    counts = Counter(kind for *_, kind in found)
    return [counts[k] for k in kinds], digest(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)))


def without_shared_lines(docs: list[tuple[int, str | None]], least: int = 3) -> dict[int, tuple]:
    """n_lines, n_dropped and the remaining text by document id."""

    def key(line: str) -> str:
        return line.strip(SPACE).translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < least or max(holders[key(x)]) == doc_id]
        out[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return frozenset()
    width = min(width, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def groups(docs: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id by document id, comparing documents that share a shingle."""
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    first = {s: d for d, s in sorted(sets.items(), reverse=True)}
    root = {d: d for d in sets}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    def join(a: int, b: int) -> None:
        a, b = sorted((find(a), find(b)))
        root[b] = a

    for d, s in sets.items():
        if s:
            join(d, first[s])
    holders = defaultdict(list)
    for s, d in sorted(first.items(), key=lambda item: item[1]):
        shared = Counter(other for x in s for other in holders[x])
        for other, both in shared.items():
            if 100 * both >= percent * (len(s) + len(sets[other]) - both):
                join(d, other)
        for x in s:
            holders[x].append(d)
    return {d: (len(s), find(d)) for d, s in sets.items()}


def nearest(vectors: list[tuple[int, list | None]], k: int) -> set[tuple[int, int, int, int]]:
    """(query, rank, id, score) of the best inner products for ids divisible by 20."""
    usable = {
        i: [floor(64 * float(x)) for x in v] for i, v in vectors if v is not None and all(x is not None and isfinite(x) for x in v)
    }
    out = set()
    for q, left in usable.items():
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(left, right)), i) for i, right in usable.items() if i != q)
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out
