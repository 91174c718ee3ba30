"""Pure-Python reference implementations of the corpus operators, using texts keyed by document ID."""

import re
from collections import Counter
from itertools import combinations, groupby

Texts = dict[int, str | None]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def jaccard_edges(
    texts: Texts, width: int = 5, threshold_pct: int = 80
) -> dict[tuple[int, int], float]:
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }
    edges = {}
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        min_size, max_size = sorted(
            (len(shingle_sets[left_id]), len(shingle_sets[right_id]))
        )
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                edges[left_id, right_id] = overlap / (min_size + max_size - overlap)
    return edges


def connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def jaccard_components(
    texts: Texts, width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    component_ids = connected_components(
        texts, jaccard_edges(texts, width, threshold_pct)
    )
    return sorted(
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in texts.items()
    )


def without_repeats(
    texts: Texts, min_length: int, keep_first: bool
) -> dict[int, tuple[bytes, list[tuple]]]:
    """Remove duplicate substrings and return the remaining bytes and removed spans for each document."""
    encoded_texts = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    window_hashes = {
        doc_id: [
            hash(data[offset : offset + min_length])
            for offset in range(len(data) - min_length + 1)
        ]
        for doc_id, data in encoded_texts.items()
    }
    counts = Counter(
        window_hash for hashes in window_hashes.values() for window_hash in hashes
    )
    seen = set()
    results = {}
    for doc_id, data in encoded_texts.items():
        removal_mask = bytearray(len(data))
        for offset, window_hash in enumerate(window_hashes[doc_id]):
            if window_hash in seen if keep_first else counts[window_hash] > 1:
                removal_mask[offset : offset + min_length] = b"x" * min_length
            seen.add(window_hash)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = kept_bytes, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ]
    return results


def contamination(
    texts: Texts, items: list[tuple], window_size: int = 13
) -> list[tuple]:
    """Return ``(doc_id, n_words, hit_words, item_ids, contaminated)`` per document, matching benchmark n-grams."""

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window_size], set()).add(
                item_id
            )
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in sorted(texts.items()):
        words = tokenize(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + size]]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_item_ids - {None})),
                contaminated,
            )
        )
    return results


def without_boilerplate(
    pages: list[tuple], max_ratio: float = 0.02, min_pages: int = 3
) -> list[tuple]:
    """Return ``(doc_id, host, text)`` rows with each site's boilerplate lines removed."""
    results = []
    for _, site_pages in groupby(
        sorted(pages, key=lambda page: repr(page[1])), key=lambda page: page[1]
    ):
        site_pages = list(site_pages)
        page_counts = Counter(
            line
            for *_, text in site_pages
            for line in {*map(bytes.strip, (text or "").encode().split(b"\n"))}
        )
        boilerplate = {
            line
            for line, n in page_counts.items()
            if line and n >= min_pages and n / len(site_pages) > max_ratio
        }
        for doc_id, host, text in site_pages:
            lines = [
                line
                for line in (text or "").split("\n")
                if line.encode().strip() not in boilerplate
            ]
            results.append((doc_id, host, text and "\n".join(lines)))
    return results
