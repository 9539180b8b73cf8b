"""Synthetic texts and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from tests.support.frames import make_df

# Synthetic edge cases: unusual whitespace, combining and supplementary characters, non-Latin scripts, special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "one two",
    "  leading and trailing  ",
    "tabs\tand\r\nline\n\n\nbreaks \n here\x0bvertical\x0cfeed\x1cseparator\x00nul",
    "no\u00a0break\u2003em\u3000wide\u0085next\u2028line \u00a0 spaces",
    "Café cafe\u0301 CAFÉ ÀÉÎ straße İstanbul ΟΔΟΣ ǅ ﬁn \u0301lone",
    "😀 emoji 👩‍👩‍👧 𝔘𝔫𝔦 中文没有空格 Привет, МИР. ёлка",
    "it's I'M we'LL don't 'quoted' rock'n'roll 's",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endof text|>",
    "12345 3.14 1,000,000 ½ ٣ x.y,z a..b e.g., end.",
    "!!!!!!!!! ......... aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa #*$%&|<>",
]

# Column names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = (
    "id size digest serial node group count label score kept spans ids length rank row host path rule verdict "
    "payload content doc variant vector n_words component_id"
).split()


def generate_text(
    seed, num_words, syllables="ka lo mi ten sur an or the in of".split()
):
    """Generate random sentences with ``num_words`` words in total."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return " ".join(sentences)


def documents(spark, texts):
    """Create a DataFrame of the texts, with ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*CLASHING_COLUMNS, "odd.name")]
    )


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def read_table_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def components(num_nodes, edges):
    """Return, for each node, the smallest node ID in its connected component and its own degree."""
    neighbours = [set() for _ in range(num_nodes)]
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in range(num_nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return [(component_ids[node], len(neighbours[node])) for node in range(num_nodes)]
