"""Brute-force reference implementations used to verify the operators' results."""

import re

import xxhash


def lower(text):
    return (text or "").encode().lower().decode()


def fingerprint(text, size=4):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = (
        [" ".join(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a in nodes:
        for b in nodes:
            if component_by_node[a] is not component_by_node[b] and has_edge(a, b):
                merged = component_by_node[a] | component_by_node[b]
                component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def measure_overlap(text, benchmark_items, size=13):
    """Measure the n-gram overlap between a text and the benchmark items.

    Return the word count, the matched word count, the matched item IDs, and whether at least 5% of words matched.
    """
    tokens = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        item_tokens = words(item_text)
        n = min(size, len(item_tokens))
        ngrams = (
            {tuple(item_tokens[i : i + n]) for i in range(len(item_tokens) - n + 1)}
            if item_tokens
            else ()
        )
        for start in range(len(tokens) - n + 1):
            if tuple(tokens[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
    )
