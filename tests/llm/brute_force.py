"""Brute-force reference implementations of the exact operators. Corpora are passed as ``{doc_id: text}``."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWERCASE_TABLE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def build_span_report(text, rules):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    counts = {f"n_{kind}": sum(span[3] == kind for span in spans) for kind in rules}
    return counts | {
        "base_sha256": sha256(
            ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        )
    }


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def find_repeated_words(words, n):
    windows = ngrams(words, n)
    counts = Counter(windows)
    covered_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(n)
    }
    return [words[position] for position in covered_positions]


def compute_repetition_stats(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    n_repeat_words = len(find_repeated_words(words, 8))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def simhash(text):
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = ngrams(words, min(3, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if (x ^ y).bit_count() <= max_distance
    ]


def find_duplicate_substrings(texts, window_size=100):
    seen, reports = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if text[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(text[start : start + window_size])
        reports[doc_id] = {
            "n_bytes": len(text),
            "n_removed": sum(removal_mask),
            "n_spans": len(re.findall(b"\1+", removal_mask)),
            "kept_sha256": sha256(
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                )
            ),
        }
    return reports


def compute_contamination(texts, benchmark_items):
    def extract_words(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )

    inverted_index = defaultdict(set)
    for item_id, item_text in benchmark_items.items():
        if words := extract_words(item_text):
            for window in ngrams(words, min(13, len(words))):
                inverted_index[window].add(str(item_id))
    window_sizes = set(map(len, inverted_index))
    reports = {}
    for doc_id, text in texts.items():
        words = extract_words(text)
        hits = [
            (start, window)
            for n in window_sizes
            for start, window in enumerate(ngrams(words, n))
            if window in inverted_index
        ]
        n_hit = len(
            {start + offset for start, window in hits for offset in range(len(window))}
        )
        item_ids = sorted(
            {item_id for _, window in hits for item_id in inverted_index[window]}
        )
        reports[doc_id] = {
            "n_words": len(words),
            "n_hit": n_hit,
            "n_items": len(item_ids),
            "items_sha256": sha256(",".join(item_ids)),
            "contaminated": n_hit > 0 and 20 * n_hit >= len(words),
        }
    return reports


def best_fit_decreasing(sizes, capacity):
    """Pack the items with best-fit decreasing and return the sorted bin loads."""
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [i for i, load in enumerate(loads) if load + size <= capacity]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return sorted(loads)
