"""Synthetic test texts and pure Python reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest

from tests.support import data_dir, read_pandas

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "it's they're we've I'm he'll she'd ''s 'S x'll'd '",
    "tab\tand\n\nbreaks \n  end  ",
    "\N{NO-BREAK SPACE}\N{EM SPACE} a\N{IDEOGRAPHIC SPACE}b\x85c\x1cd \x00",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul e\N{COMBINING ACUTE ACCENT}. x \N{COMBINING ACUTE ACCENT}y 🙂🙂 ½²٣",
    "漢字だけの文章です。空白はありません",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|endoftext|>'s <|endoftext| <|ENDOFTEXT|>",
    "1234567890 3.14, a.b,c... a.'s a,, -- ==",
    "a" * 3001,
    "ab" * 700 + " " * 600 + "-" * 900,
]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = ["an", "er", "th", "ou", "ing", "st", "é", "ly", "ko", "mi", "ra", "ß"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def load_document_texts(scale: str = "sf0.001") -> dict[int, str]:
    return read_pandas(data_dir(scale), "documents").set_index("doc_id").text.to_dict()


def plain_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts: dict[int, str | None]) -> dict[int, int]:
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return reference_connected_components(fingerprints, edges)


def reference_span_dedup(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each document."""
    ngram_counts, results = Counter(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            ngram_counts[data[start : start + width]] += 1
            if ngram_counts[data[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated
    return results
