"""Small test corpora. All text is synthetic, including the edge cases and rows that look corrupted."""

from __future__ import annotations

import random

from martwright.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from martwright.llm.subwords import resolve_tokenizer_path

DOCUMENT_COLUMNS = "doc_id long, text string"
SYLLABLES = ("ka", "lo", "mi", "ter", "ün", "ra", "so", "vé", "nu", "pa", "dor", "el")
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "score",
    "predicted",
    "digest",
    "position",
    "recipe",
    "keep_id",
    "kept",
    "fingerprint",
    "component_id",
    "lost",
    "n_sentences",
    "range",
    "rank",
    "arc",
    "shard",
    "slot",
    "ids",
    "words",
    "quality",
    "held_out",
    "count",
    "a.b",
    "_chosen",
)


def words_of(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def generate_sentence(rng: random.Random, n_words: int) -> str:
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
        ).capitalize()
        + "."
    )


def generate_text(seed: int, n_sentences: int = 12) -> str:
    rng = random.Random(seed)
    return "".join(
        generate_sentence(rng, rng.randint(3, 14)) + rng.choice("   \n")
        for _ in range(n_sentences)
    ).strip()


EDGE_CASE_DOCUMENTS = [
    (-(2**63), generate_text(1)),
    (0, None),
    (1, ""),
    (2, " \t\n\x0b\x0c\r "),
    (3, "One"),
    (4, "one two THREE"),
    (
        5,
        "ÄÖÜ İ ΟΔΟΣ e\u0301 \u0301a\xa0b\u2028c 梦🙂 \x00 ▁ \ufffd it's <|endoftext|> <s>",
    ),
    (6, generate_text(2, 4000)),
    (7, "x" * 30_000),
    (8, "again " * 3000),
    (9, generate_text(1).replace(" ", " \t")),
    (10, " " + generate_text(1)),
    (11, generate_text(3)),
    (2**63 - 1, generate_text(3)),
]
# Add a duplicate row and a row with a null ID.
EDGE_CASE_ROWS = [
    *EDGE_CASE_DOCUMENTS,
    EDGE_CASE_DOCUMENTS[5],
    (None, "Nobody wrote this."),
]


def word_tokenizer_file() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


def piece_model_file() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


def brute_force_components(nodes: list[int], has_edge) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    component_ids = {}
    for root in sorted(nodes):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids |= dict.fromkeys(neighbors, root)
            frontier += neighbors
    return component_ids
