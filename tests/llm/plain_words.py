"""Plain restatements of the operators on words and phrases, over all documents at once."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spelling_variants(counts: dict[str, int]) -> set[tuple]:
    """Variants among words given with their counts, by deleting each character of each word."""
    near, without = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            shorter = word[:i] + word[i + 1:]
            without[shorter, i].add(word)
            if shorter in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for words in without.values():
        for word in words:
            near[word] |= words - {word}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def collocations(documents: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    total, count = Counter(), defaultdict(Counter)
    for lang, text in documents:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    count[lang or "und"][tuple(words[i:i + k])] += 1
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        rows = []
        for p, a in found.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)
