"""Small test corpora and reference implementations. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seesaw.workspace import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE ",
    "  two   words\n\n",
    "12 345 !?",
    "École Éé ß İ ﬁn e\u0301 \u0301x ΟΔΟΣ σ",
    "no\xa0break \xa0 wide\u3000 space\u2003 \x85 a\x1c b\x00 c",
    "日本語のテキスト 😀 👩\u200d👩\u200d👧 ▁ sign▁ ▁▁a",
    "<s> x</s> <unk> <|endoftext|> y<|startoftext|>z it's 'll",
    "tabs\tand\r\nline ends \r\n" + " " * 40 + "indented",
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows, plus a constant column for each ``clashing`` name."""
    docs = create_small_table(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns({name: lit("extra") for name in clashing})


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, vocab_size: int = 5000
) -> str:
    """Return ``text`` with random words replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + num_removed] = random_text(rng, num_added, vocab_size).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words((text or "").translate(_ASCII_LOWER))
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(sets: list[set], threshold_pct: int) -> list[tuple[int, int]]:
    """Return the index pairs of all non-empty sets with a Jaccard similarity of at least ``threshold_pct`` percent."""
    non_empty = [(i, items) for i, items in enumerate(sets) if items]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(non_empty, 2)
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def smallest_in_component(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
