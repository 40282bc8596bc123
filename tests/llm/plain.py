"""Plain Python versions of the corpus jobs, for small inputs."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import xxhash

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACES = " \t\n\r\x0b\x0c"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def contamination(docs, items, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    held = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            held[tuple(own[i : i + window])].add(item)
    sizes = {len(w) for w in held}
    out = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (w := tuple(own[i : i + size])) in held:
                    hit.update(range(i, i + size))
                    found |= held[w]
        out[doc] = (len(own), len(hit), len(found), sha256(",".join(sorted(map(str, found)))), bool(hit))
    return out


def repeats(docs, window=50):
    first = {}
    for doc, text in sorted(docs):
        own = split(text)
        for i in range(len(own) - window + 1):
            first.setdefault(tuple(own[i : i + window]), doc)
    out = {}
    for doc, text in docs:
        own, gone = split(text), set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (len(own), len(gone), sha256(" ".join(w for i, w in enumerate(own) if i not in gone)))
    return out


def common_lines(docs, min_chars=1, min_docs=10):
    key = lambda line: line.strip(SPACES).translate(UPPER)
    seen = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            seen[key(line)].add(doc)
    out = {}
    for doc, text in docs:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < min_chars or len(seen[key(x)]) < min_docs]
        out[doc] = (len(own), len(own) - len(kept), sha256("\n".join(kept)))
    return out


def near_duplicates(docs, shingle=3, most=2):
    prints = {}
    for doc, text in docs:
        own = split((text or "").translate(UPPER))
        parts = [" ".join(own[i : i + shingle]) for i in range(len(own) - shingle + 1)] or ([" ".join(own)] if own else [])
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    values = np.array(list(prints.values()), np.uint64)
    ids = list(prints)
    root = {d: d for d in ids}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for i, own in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ own) <= most):
            a, b = find(ids[i]), find(ids[j])
            root[max(a, b)] = min(a, b)
    return {d: (f"{prints[d]:016x}", find(d)) for d in ids}


def token_ids(docs, tokenizer, end=1):
    out, start = {}, 0
    for doc, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]
        out[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


def word_scores(docs, training):
    own = {d: [*split((t or "").translate(UPPER)), ""] for d, t in docs}
    counts = Counter(w for d in own if training(d) for w in own[d])
    total, kinds = sum(counts.values()), len(counts)
    return {d: (len(ws), sum(counts[w] > 0 for w in ws), total, sum(log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)) for d, ws in own.items()}


def match_scores(docs, training, order=5):
    """Prediction by partial matching with one dictionary of followers for each context."""
    whole = lambda t: b" " * order + " ".join([*split((t or "").translate(UPPER)), ""]).encode() + b" "
    followers = defaultdict(Counter)
    for doc, text in docs:
        data = whole(text)
        for i in range(order, len(data) if training(doc) else 0):
            for k in range(order + 1):
                followers[data[i - k : i]][data[i]] += 1

    def cost(context, byte):
        total, gone = 0.0, set()
        for k in range(order, -1, -1):
            seen = followers.get(context[order - k :], {})
            left = {b: n for b, n in seen.items() if b not in gone}
            if byte in left:
                return total + log10((left[byte] - 0.5) / sum(left.values()))
            if left:
                total += log10(len(left) / 2 / sum(left.values()))
            gone |= left.keys()
        return total - log10(256 - len(gone))

    return {d: sum(cost(data[i - order : i], data[i]) for i in range(order, len(data))) for d, t in docs for data in [whole(t)]}


def archives(pages):
    first = {}
    for page, html in sorted(pages, key=lambda x: x[0]):
        first.setdefault(html or "", page)
    out = {}
    for page, html in pages:
        data, origin = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[page] = (len(data), digest, "response" if origin == page else "revisit", None if origin == page else origin)
    return out


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def personal_data(text):
    """The spans that a check alone confirms, as kind:start:end."""
    number = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(number(m)) <= 15),
    }
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, good)) in enumerate(rules.items()) for m in re.finditer(pattern, text or "") if good(m)]
    return [name for _, _, name in sorted(found)]


def source_audit(docs, min_docs=10, top=10):
    """Rows (lang, source, part, item, value, rank) over every pair of sources and every kept term."""
    uses, seen, everything = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        uses[lang, source].update(terms)
        everything[lang].update(terms)
        seen[lang].update(set(terms))
    kept = {lang: [t for t, n in seen[lang].items() if n >= min_docs] for lang in everything}

    def shares(counts, terms):
        total = sum(counts[t] for t in terms)
        return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms}

    p = {group: shares(counts, kept[group[0]]) for group, counts in uses.items()}
    gap = lambda a, b: (a - b) ** 2 // (a + b)
    out = []
    for lang, source in uses:
        own, common = p[lang, source], shares(everything[lang], kept[lang])
        pairs = [(-sum(gap(own[t], p[lang, other][t]) for t in own), other) for at, other in uses if at == lang and other != source]
        terms = [(-gap(own[t], common[t]), t) for t in own if uses[lang, source][t] and own[t] > common[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)
