"""Plain single-process versions of the operators' results, to compare with."""

import base64
import hashlib
import re
import zlib

import numpy as np

SPACE = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def near_duplicates(texts, percent=85):
    """doc_id -> (set size, component) by comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    having = {}
    for i, s in sets.items():
        for x in s:
            having.setdefault(x, []).append(i)
    common = {}
    for i, s in sets.items():
        for x in s:
            for j in having[x]:
                if j < i:
                    common[i, j] = common.get((i, j), 0) + 1
    links = [(i, j) for (i, j), n in common.items() if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n)]
    found = components(texts, links)
    return {i: (len(sets[i]), found[i]) for i in texts}


def exact_duplicates(texts):
    """doc_id -> (keep_id, group size, digest)."""
    groups = {}
    for i, t in texts.items():
        groups.setdefault(SPACE.sub("", t or ""), []).append(i)
    out = {}
    for key, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        digest = hashlib.sha256(key.encode()).hexdigest()
        out |= {i: (keep, len(ids), digest) for i in ids}
    return out


def targets(sizes, weights, total, most):
    """source -> target; an overfull source passes its excess on, again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = total * sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return out | share
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def archive(pages):
    """page_id -> (bytes, digest, type, refers_to)."""
    payloads = {i: (h or "").encode() for i, h in pages.items()}
    last = {}
    for i, p in payloads.items():
        last[p] = max(i, last.get(p, i))
    return {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
            for i, p in payloads.items()}


def token_ids(texts, tokenizer, end_id):
    """doc_id -> (start, number of ids, crc32)."""
    out, start = {}, 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, end_id]
        out[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


def near_vectors(vectors, least=0.9):
    """vec_id -> (links, component)."""
    fine = {i: np.array(v, float) for i, v in vectors.items()
            if v is not None and None not in list(v) and np.isfinite(np.array(v, float)).all() and np.any(v)}
    ids = list(fine)
    unit = np.stack([fine[i] / np.linalg.norm(fine[i]) for i in ids])
    close = unit @ unit.T >= least
    np.fill_diagonal(close, False)
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close))]
    count = dict(zip(ids, close.sum(1)))
    found = components(vectors, links)
    return {i: (int(count.get(i, 0)), found[i]) for i in vectors}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    """Fixed-pattern spans of one text as (start, kind's place, stop, kind)."""
    out = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "phone" and not 9 <= len(digits) <= 15
                    or kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits))):
                continue
            out.append((m.start(), order, m.end(), kind))
    return sorted(out)
