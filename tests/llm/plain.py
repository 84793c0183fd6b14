"""Plain restatements of what the corpus operators return, one document at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def secret_row(text: str | None) -> tuple:
    text = text or ""
    kinds = (
        ("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
                   r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16))
    spans = [(m.start(), order, kind, m.end()) for order, (kind, pattern, group, least) in enumerate(kinds)
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    counts = Counter(s[2] for s in spans)
    return (*(counts[k[0]] for k in kinds), sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))))


def quality_row(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), n < 20 or 100 * len(repeated) > 30 * n)


def repeated_bytes(documents: list[tuple[int, str | None]], least: int = 50) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    texts = {d: (t or "").encode() for d, t in documents}
    for d in sorted(texts):
        for i in range(len(texts[d]) - least + 1):
            first.setdefault(texts[d][i:i + least], d)
    out = {}
    for d, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - least + 1):
            if first[t[i:i + least]] < d:
                gone[i:i + least] = b"\1" * least
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[d] = (len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept))
    return out


def shingle_similarity(a: str, b: str, k: int = 5) -> float:
    """Jaccard similarity of the sets of runs of k words."""
    sets = []
    for text in (a, b):
        words = text.lower().split()
        k_ = min(k, len(words))
        sets.append({tuple(words[i:i + k_]) for i in range(len(words) - k_ + 1)} if words else set())
    return len(sets[0] & sets[1]) / max(1, len(sets[0] | sets[1]))
